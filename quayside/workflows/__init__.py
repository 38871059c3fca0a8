"""Multi-step workflows that modify a warehouse. Each can be rerun after an interruption without duplicating rows."""
