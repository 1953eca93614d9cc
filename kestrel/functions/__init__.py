"""Column-level helpers shared by the jobs: text normalisation, tokenising, parsing, time."""
