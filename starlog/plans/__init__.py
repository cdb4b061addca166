"""Jobs: operators wired to the stored exports with the audit's parameters."""
