"""The jobs, one package per subject. Each takes a session and a data folder and returns its result."""
