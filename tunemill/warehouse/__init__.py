"""The listening warehouse: raw layer, dimensions, facts, audits and engagement marts."""
