"""Brand metrics from transaction lines: loyalty, repeat purchases, penetration and their trends."""
