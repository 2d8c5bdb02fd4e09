"""Task intake from mail, chat and schedules, task execution, and run history reports."""
