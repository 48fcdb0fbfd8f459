"""Column-level building blocks: strict casts, UTC time arithmetic and exact
decimal rounding. Every function returns a built-in Spark expression."""
