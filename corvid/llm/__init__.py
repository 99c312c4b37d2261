"""Operations for preparing language-model training data: language and quality scoring, secret
scans, tokenizing, near-duplicate joins, web archives, source mixing and vector search.

Each module holds one operation. Its operator takes DataFrames; the function named for the job takes
``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns the operator's digest."""
