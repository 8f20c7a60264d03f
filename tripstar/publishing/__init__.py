"""Tables derived from the warehouse for downstream consumers."""
