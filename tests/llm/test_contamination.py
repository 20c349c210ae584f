"""Benchmark questions in texts that hold them more than once or in another form."""

from __future__ import annotations

from attrition.llm import contamination


def found(spark, texts: list[str], question: str) -> dict[int, str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    return {r.doc_id: texts[r.doc_id].encode()[r.begin: r.end].decode() for r in contamination.contaminated(docs, benchmark).collect()}


def test_each_occurrence_is_checked_by_itself(spark):
    question = "A train leaves the old station with 12 people and 40 kg of coal while 15 more people wait for the next slow train home today"
    other = lambda a, b, c: question.replace("12", a).replace("40", b).replace("15", c)
    sheet = [question, other("21", "52", "33"), other("22", "53", "34")]
    texts = [". ".join(sheet), ". ".join(sheet[1:]), " and so on ".join([*sheet[1:], question]), "A train leaves the old station with 12 people"]
    assert found(spark, texts, question) == {0: question, 1: sheet[1], 2: question}


def test_verbatim_questions_match_in_any_form(spark):
    assert found(spark, ["What is 12 + 45 * 3 - 7?", "What is 13 + 45 * 3 - 8?"], "What is 12 + 45 * 3 - 7?") == {0: "What is 12 + 45 * 3 - 7"}
    question = "Where did Anna Berg meet Tom?"
    assert found(spark, [f"Question: {question}", question.lower(), "Where did it all begin then?"], question) == {0: question[:-1], 1: question[:-1].lower()}
