"""DuckDB views over the landed tables, for comparing jobs with their reference SQL."""


def duck_views(con, root, names):
    for n in names:
        con.sql(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{root}/{n}.parquet')")
    return con
