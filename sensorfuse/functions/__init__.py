"""Column expressions shared by all jobs: time parsing, text clean-up, exact means."""
