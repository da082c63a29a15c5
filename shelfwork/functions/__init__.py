"""Column expressions shared by the jobs. All of them are Spark built-ins and run in the JVM."""
