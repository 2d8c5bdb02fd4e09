"""Incident reporting: the weekly report, the history export, and the impact of outages on staff time and calls."""
