"""Applies stock transfers between stores in request order and reports on the results."""
