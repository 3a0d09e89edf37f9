"""Quality of web pages, judged by how their text is written: a model of labelled documents applied to the text of html."""

from __future__ import annotations

from functools import reduce
from operator import add
from string import ascii_uppercase, digits

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargostat.llm.frames import keep_result

#: What a reader doesn't see; like in a browser, a script, style or comment that never ends hides the rest.
HIDDEN = r"(?is)<(script|style)\b.*?(</\1>|\z)|<!--.*?(-->|\z)"
TAGS = r"<[^>]*>|&#?\w+;"
#: Characters whose share of a text tells prose from shouting, menus and debris.
KINDS = {"capitals": ascii_uppercase, "digits": digits, "stops": ".,;:", "calls": "!?", "bars": "|", "signs": "#$%&*+=<>@^_~/\\{}[]"}


def visible_text(html: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(html, HIDDEN, " "), TAGS, " ")


def style_of(text: Column) -> dict[str, Column]:
    """Share of each kind of character among those that aren't blank; zeros for a null or blank text."""
    solid = F.translate(F.coalesce(text, F.lit("")), " \t\r\n", "")
    size = F.greatest(F.length(solid), F.lit(1))
    return {kind: (F.length(solid) - F.length(F.translate(solid, members, ""))) / size for kind, members in KINDS.items()}


def fit_quality(texts: DataFrame, outcomes: DataFrame) -> dict[str, float]:
    """Weights of a logistic model from texts (doc_id, text) and outcomes (doc_id, good); key "" holds the constant.

    Outcomes other than 1 and 0 are left out. If all are alike, every text gets that one; without any, every text is good.
    Texts are measured where they lie, so only their measures move to the outcomes.
    """
    styles = texts.select("doc_id", *[c.alias(kind) for kind, c in style_of(F.col("text")).items()])
    seen = keep_result(styles.join(outcomes.where("good in (0, 1)").select(
        "doc_id", F.col("good").cast("double").alias("label")), "doc_id").drop("doc_id"))
    share = seen.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return {"": -1.0 if share == 0.0 else 1.0}
    rows = VectorAssembler(inputCols=list(KINDS), outputCol="features").transform(seen)
    model = LogisticRegression(regParam=0.001).fit(rows)
    return {"": float(model.intercept), **dict(zip(KINDS, map(float, model.coefficients), strict=True))}


def is_good(text: Column, weights: dict[str, float]) -> Column:
    """1 where the model finds good likelier than bad, else 0."""
    style = style_of(text)
    return (reduce(add, [style[k] * w for k, w in weights.items() if k], F.lit(weights[""])) >= 0).cast("int")
