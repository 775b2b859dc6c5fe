"""Column-level cleansing functions. All run in the JVM except user-defined rules."""
