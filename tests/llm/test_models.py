import numpy as np
import pytest
from pyspark.sql import functions as F

from recograph.llm import quality, toxicity
from recograph.llm.frames import table


def test_automaton_allows_one_edit_but_not_in_short_terms():
    automaton = toxicity.TermAutomaton(["insult", "bad"], ["grr"])
    found = {w: automaton.match(w) for w in ("insult", "insullt", "inslt", "nsult", "ins1lt", "insults", "isnult", "insuxxt", "bad", "bat", "ba", "grrowl", "gr", "", "other")}
    exact, near = toxicity.DIRECT, toxicity.MISSPELLED
    assert found == {"insult": exact, "insullt": near, "inslt": near, "nsult": near, "ins1lt": near, "insults": near, "isnult": 0.0, "insuxxt": 0.0,
                     "bad": exact, "bat": 0.0, "ba": 0.0, "grrowl": exact, "gr": 0.0, "": 0.0, "other": 0.0}


def test_misspelled_terms_count_beside_longer_forms():
    uses = {"insult ": 40, "insults ": 12, "insulting ": 8}
    beginnings = {word[:n] for word in uses for n in range(4, len(word) + 1)}
    terms, stems = toxicity.choose_terms([(b, sum(n for w, n in uses.items() if w.startswith(b)), 0) for b in sorted(beginnings)], 100, 1000)
    assert stems == ["insult"] and terms == ["insult", "insulting", "insults"]
    exact, near = toxicity.DIRECT, toxicity.MISSPELLED
    for automaton in (toxicity.TermAutomaton(terms, stems), toxicity.TermAutomaton([], stems)):
        found = {w: automaton.match(w) for w in ("insult", "insulted", "ins1lt", "lnsulted", "inslting", "isnulted", "consult")}
        assert found == {"insult": exact, "insulted": exact, "ins1lt": near, "lnsulted": near, "inslting": near, "isnulted": 0.0, "consult": 0.0}


def test_quoted_terms_count_for_less():
    counts = toxicity.TermCounts(toxicity.TermAutomaton(["insult"]))
    use = lambda text: toxicity.term_use(text, counts)[0]
    assert use("you are an insult to us") == toxicity.DIRECT
    assert use('they shouted "an insult like that" at us') == toxicity.QUOTED
    assert use("the word insult is old") == toxicity.QUOTED
    assert use("") == 0


def test_unlabelled_data_and_a_prior_separate_the_classes():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(1, 1, (3000, 3)), rng.normal(-2, 1, (1000, 3))
    model = quality.fit_positive_unlabelled(good[:1000], lambda of: of(np.vstack([good[1000:], bad])), prior=2 / 3)
    score = lambda x: np.hstack([np.ones((len(x), 1)), (x - model.mean) / model.scale]) @ model.weights > 0
    assert score(good).mean() > 0.95 and score(bad).mean() < 0.05


@pytest.mark.parametrize("label,least", [("quality", 0.97), ("toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, label, least):
    folder = f"{data_root}/sf0.01"
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = quality.training_labels(labels, label, ~held_out)
    if label == "quality":
        scored = quality.with_quality(docs, quality.fit_quality(docs, known))
    else:
        scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, known))
    rows = scored.join(labels.where(held_out), "doc_id").select(label, "score").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.3) == r[label] for r in rows]) >= least


def test_odd_rows_are_scored_without_labels_too(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 6), (None, "some text", 7)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([], "id long, label int")
    for scored in (quality.with_quality(docs, quality.fit_quality(docs, labels), "own"), toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels), "own")):
        rows = scored.collect()
        assert sorted(r.score for r in rows) == [5, 6, 7] and len({r.own for r in rows}) == 1
        assert scored.limit(0).count() == 0
