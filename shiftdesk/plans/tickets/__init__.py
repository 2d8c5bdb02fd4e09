"""Ticket pipelines: syncing the archive with the tracker, notifying customers and reporting on the backlog."""
