"""Statistical models of durations, tariffs and demand."""
