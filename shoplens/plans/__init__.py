"""The jobs: event reports, the click and ratings recommenders, people summaries, census
features and classifiers. Each module has DataFrame-level functions, queries over a folder of
tables that take ``(spark, data_dir)``, and SQL constants stating what the queries return."""
