"""Multi-job Spark workflows in which each step depends on the results of the previous one."""
