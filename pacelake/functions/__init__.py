"""Column expressions for units, dates, labels, text formatting and geometry. All of them run in the JVM."""
