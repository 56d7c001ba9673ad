"""Column expressions (JVM-side) and per-frame NumPy kernels used inside Arrow UDFs."""
