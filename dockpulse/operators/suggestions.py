"""Station names that a mistyped name probably meant.

Two names within a distance of d edits have a common form once up to d letters
are left out of each. The same holds for the first letters of both alone. So the
names are joined on such shortened forms, and only names that share one are
compared letter by letter; no name is compared with all others.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dockpulse.operators.views import latest_by

#: Letters at the start of a name that shortened forms are made of; bounds the forms of a long name.
FORM_LETTERS = 40


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, without outer spaces, in lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).strip(" ").lower()))


def _shortened(name: Column, letters: int) -> Column:
    """The first letters of a name, and all forms of them with up to `letters` left out."""
    last = forms = F.array(F.substring(name, 1, FORM_LETTERS))
    for _ in range(letters):
        without_one = lambda s: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(s)), lambda i: i > 0),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.lit(FORM_LETTERS))))
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        forms = F.concat(forms, last)
    return F.transform(F.array_distinct(forms), lambda s: F.xxhash64(s))


def name_suggestions(lookups: DataFrame, name_view: DataFrame, max_distance: int = 2) -> DataFrame:
    """For every lookup by a name that the by-name view does not hold, the names
    in it that take at most max_distance single-letter edits, compared without
    regard to case, outer spaces and Unicode form. Of names that are then equal,
    the one read last is suggested."""
    missed = lookups.where("station_id is null and station_name is not null").select("lookup_id", "station_name").distinct()
    missed = missed.join(name_view.select(F.col("name").alias("station_name")), "station_name", "left_anti")
    missed = missed.withColumn("asked", plain_name("station_name"))
    known = latest_by(name_view.select(plain_name("name").alias("plain"), "name", "key", "seq"), "plain")

    # A name has hundreds of forms, so even names that take few bytes are dealt out to many tasks.
    tasks = int(name_view.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    form = lambda names, c: names.select(c).repartition(tasks).select(c, F.explode(_shortened(F.col(c), max_distance)).alias("form"))
    near = form(missed.select("asked").distinct(), "asked").join(form(known, "plain"), "form")
    near = near.select("asked", "plain").distinct().withColumn("distance", F.levenshtein("asked", "plain", max_distance)).where("distance >= 0")
    return missed.join(near, "asked").join(known, "plain").select(
        "lookup_id", "station_name", F.col("name").alias("suggestion"), "key", "distance")
