"""Output storage. Nothing is overwritten: each write creates a new folder and then commits it."""
