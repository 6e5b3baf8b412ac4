"""The named jobs. Each takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and returns a
lazy DataFrame; jobs that must leave a table behind also write it. Reference SQL constants next to a job
state the same result in SQL over the same tables and serve as its test oracle."""
