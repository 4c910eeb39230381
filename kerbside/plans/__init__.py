"""Serving views, profile reports, example questions, batch refresh and table store."""
