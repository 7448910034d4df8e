"""Structured Streaming jobs.

Stateless stages (responses to Bronze, Bronze to Silver) use the built-in
file sinks, whose metadata log makes output exactly-once across restarts.
Stateful jobs keep their per-key state in the state store and merge each
micro-batch's updated keys into a versioned table (``streaming.versioned``),
skipping a batch id that is already published, so a replayed batch changes
nothing.
"""
