"""Business rules implemented as pure DataFrame transformations with no I/O."""
