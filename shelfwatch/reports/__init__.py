"""Reports on chart history: rank movement, leaderboards, pricing and approximate aggregates."""
