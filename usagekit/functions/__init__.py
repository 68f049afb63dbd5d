"""Column expressions shared by the jobs: labels, keys, times, numbers and text."""
