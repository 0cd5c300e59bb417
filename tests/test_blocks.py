from __future__ import annotations

import numpy as np

from recograph.operators import blocks
from recograph.operators.blocks import Blocks, Inbox


def test_values_are_joined_per_target_in_pieces(monkeypatch):
    monkeypatch.setattr(blocks, "EDGES_AT_ONCE", 2)
    # Targets 0, 2 and 3 of four vertices have 3, 1 and 2 edges.
    inbox = Inbox([(np.array([0, 1, 1, 2, 0, 2]), np.array([0, 3, 4, 6]), np.array([0, 2, 3]))], np.array([1.0, 2.0, 4.0]), 4)
    assert inbox.gather(np.add, 0.0).tolist() == [5.0, 0.0, 4.0, 5.0]
    assert inbox.gather(np.minimum, 9.0).tolist() == [1.0, 9.0, 4.0, 1.0]
    assert [t for targets, _, _ in inbox.grouped() for t in targets] == [0, 2, 3]


def test_vertices_with_nothing_new_send_nothing(spark):
    edges = spark.createDataFrame([(i, (i + 1) % 40) for i in range(40)] + [(0, 1), (0, 20)], "src long, dst long")
    seen = lambda state: {int(i): float(v) for i, v in zip(state["id"], state["got"])}
    with Blocks(spark.range(40), edges) as b:
        found = b.round(
            lambda state: (state["out"].astype(float), state["id"] == 0),
            lambda _, inbox: {"got": inbox.gather(np.add, 0.0)}, np.float64(0), seen,
        )
        got = {i: v for part in found for i, v in part.items()}
    # Vertex 0 has three edges, two of them to vertex 1; all others are silent.
    assert got == dict.fromkeys(range(40), 0.0) | {1: 6.0, 20: 3.0}
