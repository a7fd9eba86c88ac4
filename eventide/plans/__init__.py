"""The jobs: one function per job taking ``(spark, folder)`` and returning a
DataFrame, with reference SQL beside jobs whose result SQL can state."""
