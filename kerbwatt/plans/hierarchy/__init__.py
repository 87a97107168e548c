"""Region hierarchy models, structure and maintenance."""
