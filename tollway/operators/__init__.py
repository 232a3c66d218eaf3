"""DataFrame operators of the tolling job, grouped by the part of the job they serve."""
