"""DataFrame-to-DataFrame operators over catalogue tables and recommendation graphs."""
