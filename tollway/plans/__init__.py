"""Composed plans: the batch tolling job, its result lines and incremental account upkeep."""
