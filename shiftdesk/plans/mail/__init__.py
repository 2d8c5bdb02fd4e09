"""Inbox processing: screen, score and classify mail as replies, new tickets or noise."""
