import math


def norm(v, places=6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    return v


def rows_of(records, places=6):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted((tuple(norm(x, places) for x in r) for r in records), key=key)


def same_rows(df, con, sql, places=6):
    got = rows_of(df.collect(), places)
    want = rows_of(con.execute(sql).fetchall(), places)
    return got == want, got, want
