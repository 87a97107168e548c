"""Discover new releases and refresh the warehouse from them."""
