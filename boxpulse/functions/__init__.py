"""Column expressions shared by the jobs: token parsing, validity rules, weights, distances."""
