import math
from collections import Counter

from tollway import schema as S


def report(time, vid, spd, xway=0, lane=1, dir=0, seg=0, type=0, pos=None):
    """A type 0 row in the 15-field layout; unused fields hold -1."""
    return (type, time, vid, spd, xway, lane, dir, seg, seg * 5280 if pos is None else pos,
            -1, -1, -1, -1, -1, -1)


def request(type, time, vid, qid, xway=-1, day=-1):
    return (type, time, vid, -1, xway, -1, -1, -1, -1, qid, -1, -1, -1, -1, day)


def reports_df(spark, rows):
    return spark.createDataFrame(rows, S.REPORT_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 5)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)
