"""Output sinks: atomically updated tables and the notification outbox."""
