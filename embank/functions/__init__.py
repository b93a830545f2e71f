"""Column expressions for text, JSON and geometry. Only ``kernels`` runs outside the JVM."""
