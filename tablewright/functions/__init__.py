"""Row-level column expressions that run in the JVM and also work on streaming DataFrames."""
