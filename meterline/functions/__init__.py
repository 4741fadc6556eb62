"""Column expressions: JVM-side building blocks used by every job."""
