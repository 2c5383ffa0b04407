"""Reusable DataFrame operators: event parsing, fulfilment joins, leaderboards,
first-write-wins loads and key resolution."""
