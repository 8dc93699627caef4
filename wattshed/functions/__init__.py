"""Column expressions for time, energy, tariff codes and planar geometry. All run in the JVM."""
