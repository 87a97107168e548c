"""Track figures across releases and identify the current version."""
