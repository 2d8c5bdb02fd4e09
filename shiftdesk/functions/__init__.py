"""Column expressions. All except the Erlang staffing search use built-in Spark functions and run in the JVM."""
