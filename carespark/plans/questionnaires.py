"""Questionnaire outlines and questionnaire-response answers.

Outlines unnest the recursive items of each questionnaire to one row per
root-to-leaf path (levels 0 to 5; deeper items are dropped).  Answers are
read per response inside the row: the standard questions (2.1 gender, 2.3
country of birth, 2.4 marital status, 3.1 smoker) are level-1 items looked up
by linkId, so a pivot needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.operators.joins import BROADCAST_ROW_LIMIT, checked_rows, spread_left_join
from carespark.operators.questionnaires import answer_at, all_items, item_levels, level1_items, unnest_levels
from carespark.sources.tables import read_table

# Deepest level kept by outlines (levels 0 to 5, six in all).
MAX_NESTING_LEVEL = 5

# Standard answers: output column -> linkId of the level-1 question.
STANDARD_ANSWERS = {
    "gender": "2.1",
    "country_of_birth": "2.3",
    "marital_status": "2.4",
    "smoker": "3.1",
}


def outline(questionnaires: DataFrame, with_text: bool = False, max_level: int = MAX_NESTING_LEVEL) -> DataFrame:
    """One row per root-to-leaf item path with the linkId of each level."""
    q = unnest_levels(questionnaires.select("id", "item"), max_level)
    cols = [F.col("id")]
    for level in range(max_level + 1):
        cols.append(F.col(f"item{level}.linkId").alias(f"linkId_{level}"))
        if with_text and level < 2:
            cols.append(F.col(f"item{level}.text").alias(f"text_{level}"))
    return q.select(*cols)


def questionnaire_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questionnaire outline: id and linkId_0 to linkId_5."""
    return outline(read_table(spark, data_dir, "questionnaires"))


def questionnaire_outline_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline with the texts of the first two levels."""
    return outline(read_table(spark, data_dir, "questionnaires"), with_text=True)


def depth_overflow(questionnaires: DataFrame, max_level: int = MAX_NESTING_LEVEL) -> DataFrame:
    """Per questionnaire with items below ``max_level``: how many, and the deepest level."""
    levels = item_levels(questionnaires)
    items = all_items(questionnaires, levels, ["linkId"])
    per = questionnaires.select("id", F.transform(items, lambda x: x.level).alias("lv"))
    first_dropped = max_level + 1
    return per.select(
        "id",
        F.size(F.filter("lv", lambda v: v >= first_dropped)).cast("bigint").alias("dropped_items"),
        F.array_max("lv").cast("int").alias("max_level"),
    ).where(F.col("dropped_items") > 0)


def questionnaire_depth_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questionnaires with items deeper than the supported nesting level."""
    return depth_overflow(read_table(spark, data_dir, "questionnaires"))


def standard_answers(responses: DataFrame) -> DataFrame:
    """Per response: id, subject and the four standard answers as columns."""
    level1 = level1_items(F.col("item"))
    return responses.select(
        "id",
        F.col("subject.reference").alias("subject"),
        *[answer_at(level1, link).alias(name) for name, link in STANDARD_ANSWERS.items()],
    )


def questionnaire_answers(spark: SparkSession, data_dir: str, response_id: str = "f201") -> DataFrame:
    """The standard answers of one response (``f201`` by default)."""
    r = read_table(spark, data_dir, "responses").where(F.col("id") == F.lit(response_id))
    return standard_answers(r)


def response_answers_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard answers of every response."""
    return standard_answers(read_table(spark, data_dir, "responses"))


def smoker_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses counted by their gender and smoker answers."""
    return (
        response_answers_all(spark, data_dir)
        .groupBy("gender", "smoker")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def response_items_level1(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per second-level response item with its first answer."""
    r = read_table(spark, data_dir, "responses").select("id", F.col("subject.reference").alias("subject"), "item")
    u = unnest_levels(r, 1)
    return u.select(
        "id", "subject",
        F.col("item1.linkId").alias("linkid_1"),
        F.get(F.col("item1.answer"), 0).getField("valueString").alias("answer_1"),
    )


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linkId, the number of responses holding it as an unanswered leaf."""
    r = read_table(spark, data_dir, "responses")
    levels = item_levels(r)
    items = all_items(r, levels, ["linkId", "answer", "child_count"])

    def unanswered(x):
        leaf = x.child_count <= 0
        no_answer = F.coalesce(F.size(x.answer) <= 0, F.lit(True))
        return leaf & no_answer

    links = r.select("id", F.explode(F.filter(items, unanswered).getField("linkId")).alias("linkId"))
    return links.distinct().groupBy("linkId").agg(F.count(F.lit(1)).alias("responses"))


def multi_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response items (any level) carrying two or more answers."""
    r = read_table(spark, data_dir, "responses")
    items = all_items(r, item_levels(r), ["linkId", "answer"])
    multi = r.select("id", F.explode(F.filter(items, lambda x: F.size(x.answer) >= 2)).alias("x"))
    return multi.select(
        "id",
        F.col("x.linkId").alias("linkId"),
        F.size("x.answer").cast("bigint").alias("answers"),
        F.get(F.col("x.answer"), 0).getField("valueString").alias("first_answer"),
    )


# Bits for the kinds of answer values, and the kinds each question type takes; other types take every kind.
_VALUE_BITS = {"valueString": 1, "valueBoolean": 2, "valueDecimal": 4}
_TAKEN_BITS = {"string": 1, "text": 1, "choice": 1, "boolean": 2, "decimal": 4, "group": 0, "display": 0}


def form_problems(responses: DataFrame, questionnaires: DataFrame) -> DataFrame:
    """Check responses against the forms they answer: one row per response, linkId and problem.

    ``unknown form`` stands alone, without a linkId.  Otherwise an item can be
    an ``unknown question``, or hold an answer of the ``wrong type``.  Rows of
    ``questionnaires`` with the same url make one form; if it repeats a
    linkId, an answer is right when one of these questions takes it.

    Forms become one row each, with a map of their questions, so a response is
    joined once and checked within its row.
    """
    takes = F.lit(sum(_VALUE_BITS.values()))
    for kind, bits in _TAKEN_BITS.items():
        takes = F.when(F.col("question.type") == kind, bits).otherwise(takes)
    questions = (
        questionnaires.where("url is not null")
        .select("url", F.explode_outer(all_items(questionnaires, item_levels(questionnaires), ["linkId", "type"])).alias("question"))
        .groupBy("url", F.col("question.linkId").alias("linkId"))
        .agg(F.bit_or(takes).alias("takes"))
    )
    question = F.when(F.col("linkId").isNotNull(), F.struct("linkId", "takes"))
    forms = questions.groupBy(F.col("url").alias("questionnaire")).agg(F.map_from_entries(F.collect_list(question)).alias("form"))
    given = responses.select("id", "questionnaire", all_items(responses, item_levels(responses), ["linkId", "answer"]).alias("items"))
    few = checked_rows(questions, BROADCAST_ROW_LIMIT) <= BROADCAST_ROW_LIMIT
    joined = given.join(F.broadcast(forms), "questionnaire", "left") if few else spread_left_join(given, forms, "questionnaire")

    def problem(item):
        takes = F.try_element_at("form", item["linkId"])
        wrong = F.lit(False)
        for name, bit in _VALUE_BITS.items():
            wrong = wrong | (F.exists(item["answer"].getField(name), lambda value: value.isNotNull()) & (takes.bitwiseAND(F.lit(bit)) == 0))
        found = F.when(takes.isNull(), "unknown question").when(wrong, "wrong type")
        return F.struct(item["linkId"].alias("linkId"), found.alias("problem"))

    unknown = F.array(F.struct(F.lit(None).cast("string").alias("linkId"), F.lit("unknown form").alias("problem")))
    problems = F.array_distinct(F.filter(F.transform("items", problem), lambda p: p["problem"].isNotNull()))
    return joined.select("id", F.explode(F.when(F.col("form").isNull(), unknown).otherwise(problems)).alias("p")).select("id", "p.linkId", "p.problem")


def response_form_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses to unknown forms, with questions their form lacks, or with answers of the wrong type."""
    return form_problems(read_table(spark, data_dir, "responses"), read_table(spark, data_dir, "questionnaires"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _outline_sql(with_text: bool) -> str:
    levels = []
    prev = "q.item"
    joins = []
    for k in range(MAX_NESTING_LEVEL + 1):
        src = "q.item" if k == 0 else f"i{k - 1}.x.item"
        joins.append(
            f"LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len({src}) > 0 THEN {src} ELSE [NULL] END) AS x) i{k} ON true"
        )
        levels.append(f"i{k}.x.linkId AS linkId_{k}")
        if with_text and k < 2:
            levels.append(f"i{k}.x.text AS text_{k}")
    del prev
    return "SELECT q.id, " + ", ".join(levels) + " FROM questionnaires q " + " ".join(joins)


QUESTIONNAIRE_OUTLINE_SQL = _outline_sql(False)
QUESTIONNAIRE_OUTLINE_TEXT_SQL = _outline_sql(True)

_LEVEL1_SQL = "flatten(list_filter([t.item FOR t IN coalesce(r.item, [])], lambda v: v IS NOT NULL))"


def _answer_sql(link: str) -> str:
    answers = f"flatten(list_filter([x.answer FOR x IN {_LEVEL1_SQL} IF x.linkId = '{link}'], lambda v: v IS NOT NULL))"
    return f"list_filter([a.valueString FOR a IN {answers}], lambda v: v IS NOT NULL)[1]"


RESPONSE_ANSWERS_ALL_SQL = (
    "SELECT r.id, r.subject.reference AS subject, "
    + ", ".join(f"{_answer_sql(link)} AS {name}" for name, link in STANDARD_ANSWERS.items())
    + " FROM responses r"
)

QUESTIONNAIRE_ANSWERS_SQL = RESPONSE_ANSWERS_ALL_SQL + " WHERE r.id = 'f201'"

SMOKER_BY_GENDER_SQL = f"""SELECT gender, smoker, count(*) AS responses
FROM ({RESPONSE_ANSWERS_ALL_SQL}) a GROUP BY 1, 2"""

RESPONSE_ITEMS_LEVEL1_SQL = """SELECT r.id, r.subject.reference AS subject, i1.x.linkId AS linkid_1,
  CASE WHEN len(i1.x.answer) > 0 THEN i1.x.answer[1].valueString END AS answer_1
FROM responses r
LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(r.item) > 0 THEN r.item ELSE [NULL] END) AS x) i0 ON true
LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(i0.x.item) > 0 THEN i0.x.item ELSE [NULL] END) AS x) i1 ON true"""

_ALL_RESPONSE_ITEMS_SQL = """
  SELECT r.id, a.linkId, a.answer, NULL AS item FROM responses r, unnest(r.item) AS t(a) WHERE false
  UNION ALL SELECT r.id, l0.linkId, l0.answer, l0.item FROM responses r, unnest(r.item) AS t(l0)
  UNION ALL SELECT r.id, l1.linkId, l1.answer, l1.item FROM responses r, unnest(r.item) AS t(l0), unnest(l0.item) AS u(l1)
  UNION ALL SELECT r.id, l2.linkId, l2.answer, NULL FROM responses r, unnest(r.item) AS t(l0), unnest(l0.item) AS u(l1),
                   unnest(l1.item) AS v(l2)"""

UNANSWERED_QUESTIONS_SQL = f"""SELECT linkId, count(DISTINCT id) AS responses
FROM ({_ALL_RESPONSE_ITEMS_SQL}) i
WHERE coalesce(len(item), 0) = 0 AND coalesce(len(answer), 0) = 0
GROUP BY linkId"""

MULTI_ANSWER_QUESTIONS_SQL = f"""SELECT id, linkId, len(answer) AS answers, answer[1].valueString AS first_answer
FROM ({_ALL_RESPONSE_ITEMS_SQL}) i WHERE len(answer) >= 2"""

def _next_level_sql(items: str) -> str:
    return f"flatten(list_filter([x.item FOR x IN coalesce({items}, [])], lambda v: v IS NOT NULL))"


def _depth_sql() -> str:
    level = "item"
    for _ in range(MAX_NESTING_LEVEL + 1):
        level = _next_level_sql(level)
    # Stored questionnaires carry levels 0 to 6, so overflow items are level 6.
    return f"""SELECT id, len({level}) AS dropped_items, 6 AS max_level
FROM questionnaires WHERE len({level}) > 0"""


QUESTIONNAIRE_DEPTH_OVERFLOW_SQL = _depth_sql()


def _form_items_sql() -> str:
    """Every question of every form, level by level."""
    parts = []
    for depth in range(7):
        joins = "".join(f", unnest({'q' if k == 0 else f'i{k - 1}'}.item) AS t{k}(i{k})" for k in range(depth + 1))
        parts.append(f"SELECT q.url, i{depth}.linkId AS linkId, i{depth}.type AS type FROM questionnaires q{joins}")
    return " UNION ALL ".join(parts)


RESPONSE_FORM_CHECK_SQL = f"""WITH questions AS ({_form_items_sql()}),
items AS (SELECT i.id, i.linkId, i.answer, r.questionnaire FROM ({_ALL_RESPONSE_ITEMS_SQL}) i JOIN responses r USING (id)
          WHERE r.questionnaire IN (SELECT url FROM questionnaires WHERE url IS NOT NULL)),
given AS (SELECT id, questionnaire, linkId, unnest(answer) AS a FROM items),
kinds AS (SELECT id, questionnaire, linkId, 'string' AS kind FROM given WHERE a.valueString IS NOT NULL
          UNION ALL SELECT id, questionnaire, linkId, 'boolean' FROM given WHERE a.valueBoolean IS NOT NULL
          UNION ALL SELECT id, questionnaire, linkId, 'decimal' FROM given WHERE a.valueDecimal IS NOT NULL)
SELECT id, NULL AS linkId, 'unknown form' AS problem FROM responses r WHERE NOT EXISTS (SELECT 1 FROM questionnaires q WHERE q.url = r.questionnaire)
UNION ALL
SELECT DISTINCT id, linkId, 'unknown question' FROM items i
WHERE NOT EXISTS (SELECT 1 FROM questions q WHERE q.url = i.questionnaire AND q.linkId = i.linkId)
UNION ALL
SELECT DISTINCT id, linkId, 'wrong type' FROM kinds k
WHERE EXISTS (SELECT 1 FROM questions q WHERE q.url = k.questionnaire AND q.linkId = k.linkId)
  AND NOT EXISTS (SELECT 1 FROM questions q WHERE q.url = k.questionnaire AND q.linkId = k.linkId AND
    (q.type IS NULL OR q.type NOT IN ('string', 'text', 'choice', 'boolean', 'decimal', 'group', 'display')
     OR (k.kind = 'string' AND q.type IN ('string', 'text', 'choice')) OR k.kind = q.type AND k.kind <> 'string'))"""
