r"""Personal data in texts: checked formats, and more spans chosen by boosted trees.

Four formats are found by patterns with checks (address ranges, check digits,
digit counts) and are always reported. Wide generators propose further,
overlapping spans. Gradient-boosted trees judge each by its format and the words
before it; they learn from the checked spans and from credential formats in three
quarters of all texts, and a threshold calibrated on the other quarter decides what
is reported. The trees become a SQL expression that is applied in place.

Patterns use possessive quantifiers and start only where a match can: they take
linear time and constant stack on any text.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.scratch import materialize

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CHECKS = {
    "email": "true",
    "ip": "forall(split(x.value, '[.]'), part -> coalesce(try_cast(part as int) <= 255, false))",
    "card": """length(translate(x.value, ' -', '')) between 16 and 19 and aggregate(
        sequence(1, length(translate(x.value, ' -', ''))), 0, (sum, i) -> sum + element_at(
            if(i % 2 = 1, array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)),
            1 + cast(substr(reverse(translate(x.value, ' -', '')), i, 1) as int))) % 10 = 0""",
    "phone": "length(regexp_replace(x.value, '[^0-9]', '')) between 8 and 15",
}
GENERATORS = {
    "token": r"(?<!\S)[^\s0-9@]*+[0-9@]\S*[^\s.,;:!?]",
    "number": r"(?<![0-9])[0-9(][0-9() .-]{6,}[0-9]",
}
# In the words before a candidate and the candidate together: a name, = or :, and a value up to the end.
CREDENTIAL = (r"(?<![0-9A-Za-z])AKIA[0-9A-Z]{16}\W*$"
              r"|(?i:password|passwd|secret|token|api[_-]?key)[\x22\x27]?\s*[=:]\s*[\x22\x27]?[^\s\x22\x27]{8,}[\x22\x27]?\W*$")
CONTEXT_CHARS = 24
FEATURES = {
    "chars": "length(c.value)",
    "digits": "length(regexp_replace(c.value, '[^0-9]', ''))",
    "capitals": "length(regexp_replace(c.value, '[^A-Z]', ''))",
    "small": "length(regexp_replace(c.value, '[^a-z]', ''))",
    "dots": "length(regexp_replace(c.value, '[^.]', ''))",
    "gaps": "length(regexp_replace(c.value, '[^ ()-]', ''))",
    "at_signs": "length(regexp_replace(c.value, '[^@]', ''))",
    "assigned": "cast(c.value rlike '[A-Za-z][=:]' as int)",
    "after_assignment": r"cast(c.before rlike '[A-Za-z][\x22\x27]?\s*[=:]\s*[\x22\x27]?$' as int)",
    "after_phone_word": "cast(lower(c.before) rlike 'phone|mobile|tel|call|fax' as int)",
    "after_mail_word": "cast(lower(c.before) rlike 'mail|contact|write to' as int)",
    "after_secret_word": "cast(lower(c.before) rlike 'password|secret|token|key' as int)",
    "after_money_word": "cast(lower(c.before) rlike 'card|account|iban|visa' as int)",
}


def find_personal_data(docs: DataFrame, text_col: str = "text", precision: float = 0.95) -> DataFrame:
    """``docs`` with ``checked`` and ``added``: arrays of spans ``(kind, start, end, value)``.

    Positions are code points from 0, the end exclusive. ``checked`` is ordered by
    kind (email, ip, card, phone), then start. ``added`` holds spans of the kind
    ``other`` that overlap no checked span. The trees learn from the spans of all texts but a
    quarter, chosen by a hash of the text. The threshold is the lowest score at which
    ``precision`` of the spans to add are right in that quarter. With no positive examples
    nothing is added.

    Null and empty texts have no spans. Columns named ``checked`` or ``added`` are
    replaced.
    """
    others = [c for c in docs.columns if c not in ("checked", "added")]
    proposed = _propose(docs.select(*others), text_col)
    chosen = _train(docs.select(F.col(f"`{text_col}`").alias("text")), precision)
    added = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")
    if chosen:
        # Candidates come by start; one that begins inside the last accepted one is left out.
        added = F.expr(f"""aggregate(array_sort(filter(candidates, c -> {_FREE} and {chosen})),
            named_struct('last', 0, 'spans', cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)),
            (a, c) -> if(c.start < a.last, a, named_struct('last', c.end, 'spans', concat(a.spans, array(
                named_struct('kind', 'other', 'start', c.start, 'end', c.end, 'value', c.value))))),
            a -> a.spans)""")
    return proposed.select(*others, "checked", added.alias("added"))


def redact(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every found span replaced by its kind in square brackets, all columns kept."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    found = find_personal_data(docs.select(whole, F.col(f"`{text_col}`").alias("text")), **options)
    text = F.expr(f"""aggregate(array_sort(transform(concat(checked, added), s -> struct(s.start, s.end, s.kind))),
        named_struct('last', 0, 'parts', cast(array() as array<string>)),
        (a, s) -> if(s.start < a.last, a, named_struct('last', s.end, 'parts', concat(a.parts, array(
            substr(text, a.last + 1, s.start - a.last), concat('[', s.kind, ']'))))),
        a -> concat(array_join(a.parts, ''), substr(text, a.last + 1)))""")
    return found.select(*[text.alias(c) if c == text_col else F.col(f"document.`{c}`") for c in docs.columns])


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "checked", F.concat("checked", "added").alias("spans"))
    counts = [F.expr(f"cast(size(filter(checked, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed("checked"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


_FREE = "not exists(checked, s -> s.start < c.end and c.start < s.end)"


def _spans(text: str, pattern: str, kind: str) -> str:
    """All matches with their positions: the pieces between them give the distances."""
    return f"""aggregate(
        filter(zip_with(split({text}, r'{pattern}', -1), regexp_extract_all({text}, r'{pattern}', 0),
                        (gap, value) -> struct(length(gap) as gap, value as value)), x -> x.value is not null),
        named_struct('last', 0, 'spans', cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)),
        (a, x) -> named_struct('last', a.last + x.gap + length(x.value), 'spans', concat(a.spans, array(named_struct(
            'kind', '{kind}', 'start', a.last + x.gap, 'end', a.last + x.gap + length(x.value), 'value', x.value)))),
        a -> a.spans)"""


def _propose(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with ``checked`` spans and ``candidates`` ``(start, end, value, before)``."""
    text = f"`{text_col}`"
    none = "cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)"
    checked = [f"filter(if({text} rlike '{sign}', {_spans(text, PATTERNS[kind], kind)}, {none}), x -> {CHECKS[kind]})"
               for kind, sign in (("email", "@"), ("ip", "[0-9][.][0-9]"), ("card", "[0-9]"), ("phone", "[+][0-9]"))]
    wide = ", ".join(_spans(text, pattern, name) for name, pattern in GENERATORS.items())
    before = f"substr({text}, greatest(x.start - {CONTEXT_CHARS}, 0) + 1, least(x.start, {CONTEXT_CHARS}))"
    candidates = f"""transform(if({text} rlike '[0-9@]', concat({wide}), {none}),
        x -> struct(x.start as start, x.end as end, x.value as value, {before} as before))"""
    both = f"struct(coalesce(concat({', '.join(checked)}), {none}) as checked, coalesce({candidates}, array()) as wide)"
    # The one-element explode keeps later expressions from computing the patterns again.
    return (docs.withColumn("__found", F.explode(F.array(F.expr(both))))
            .select(*docs.columns, F.col("__found.checked").alias("checked"), F.col("__found.wide").alias("candidates")))


def _train(texts: DataFrame, precision: float) -> str | None:
    """The SQL condition on a candidate ``c`` under which the trees accept it."""
    # Copies of a text are either all learned from or all kept for the threshold.
    unseen = F.pmod(F.xxhash64("text"), F.lit(4)) == 2
    found = _propose(texts.where("text rlike '[0-9@]'").select("text", unseen.alias("unseen")), "text")
    sort = f"case when not ({_FREE}) then 'checked' when concat(c.before, c.value) rlike r'{CREDENTIAL}' then 'credential' end"
    # Candidates that look alike to the trees become one row with their number.
    rows = materialize(found.select("unseen", F.explode("candidates").alias("c"), "checked")
                       .select("unseen", F.expr(sort).alias("sort"),
                               *[F.expr(f"cast({e} as double)").alias(name) for name, e in FEATURES.items()])
                       .groupBy("unseen", "sort", *FEATURES).agg(F.count("*").alias("n"))
                       .withColumn("label", F.col("sort").isNotNull().cast("int")), "personal_data_examples")
    seen = rows.where("not unseen")
    sizes = {r["sort"]: r["n"] for r in seen.groupBy("sort").agg(F.sum("n").alias("n")).collect()}
    if len(sizes) < 2 or None not in sizes:
        return None
    # Each sort weighs the same, or the trees would pass over credentials where they are few.
    weight = F.coalesce(*[F.when(F.col("sort").eqNullSafe(sort), sum(sizes.values()) / n) for sort, n in sizes.items()])
    seen = seen.withColumn("weight", weight * F.col("n"))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(seen)
    model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=8, maxDepth=3, maxBins=16, seed=7).fit(assembled)
    trees = zip(model.treeWeights, model.trees)
    score = " + ".join(f"{weight} * {_tree_sql(tree._java_obj.rootNode())}" for weight, tree in trees)
    by_score = (rows.where("unseen and sort is distinct from 'checked'").withColumn("score", F.round(F.expr(score), 3)).groupBy("score")
                .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score")))
    # Rounded scores take a few thousand values at most.
    right = total = 0
    limit = None
    for r in by_score.collect():
        right, total = right + r["right"], total + r["n"]
        if right >= precision * total:
            limit = r["score"]
    if limit is None:
        return None
    for name, expression in FEATURES.items():
        score = score.replace(f"`{name}`", f"({expression})")
    return f"round({score}, 3) >= {limit}"


def _tree_sql(node) -> str:
    """A regression tree as nested conditions on the feature columns."""
    if node.subtreeDepth() == 0:
        return f"({node.prediction()}D)"
    split = node.split()
    name = list(FEATURES)[split.featureIndex()]
    return (f"if(`{name}` <= {split.threshold()}D, {_tree_sql(node.leftChild())}, {_tree_sql(node.rightChild())})")
