"""Sales, audience and customer metrics derived from the fact table."""
