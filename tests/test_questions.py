"""Tests for question routing and answering. The questions in this module are synthetic."""

import re

import pytest

from holdfast.functions.wording import extract_numbers
from holdfast.operators.offers import Catalog
from holdfast.plans import retention, scoring, service
from holdfast.runtime import create_local_dataframe
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.tables import read_customers, read_table
from tests.support import assert_same_rows, copy_tables, read_rows


def find_phrase_offsets(phrase: str, text: str) -> list[int]:
    padded = f" {text.lower()} "
    starts = [
        start
        for start in range(1, len(padded))
        if padded.startswith(phrase.lower(), start)
    ]
    return [
        start - 1
        for start in starts
        if not padded[start - 1].isalnum() and not padded[start + len(phrase)].isalnum()
    ]


def numbers_in(text: str) -> list[tuple[float, bool]]:
    """Return the value of each number in the text and whether it is a customer count."""
    numbers = []
    for match in re.finditer(r"([0-9]+(?:[.,][0-9]+)*)([kK]?)", text):
        integer_part, *digit_groups = re.split("[.,]", match[1])
        while digit_groups and len(digit_groups[0]) == 3:
            integer_part += digit_groups.pop(0)
        next_char = text[match.end() : match.end() + 1]
        if (
            len(digit_groups) < 2
            and not next_char.isalpha()
            and next_char not in ("-", "%")
        ):
            value = float(
                f"{integer_part}.{''.join(digit_groups)}0e{3 if match[2] else 0}"
            )
            count_phrases = {
                f"top {match[0]}": 4,
                f"{match[0]} customers": 0,
                f"{match[0]} clientes": 0,
            }
            is_count = any(
                match.start() - offset in find_phrase_offsets(phrase, text)
                for phrase, offset in count_phrases.items()
            )
            numbers.append((value, is_count and value.is_integer()))
    return numbers


def expected_routes(text: str, phrases: list[dict], offers: list[dict]) -> list[tuple]:
    topics = {
        row["topic"]
        for row in phrases
        if row["phrase"].lower() in text.lower()
        and find_phrase_offsets(row["phrase"], text)
    }
    if ids := {
        match.upper()
        for match in re.findall("[0-9]{5}-[A-Za-z]{5}", text)
        if find_phrase_offsets(match, text)
    }:
        return [
            (topic, customer_id, None, None)
            for customer_id in ids
            for topic in topics & {"profile", "risk", "reasons", "offer"}
        ]
    topic = next(
        (
            topic
            for topic in ("what_if", "budget", "safest", "riskiest")
            if topic in topics
        ),
        None,
    )
    if topic == "what_if":
        offer_matches = (
            (
                offer,
                offer["cost_value"]
                and find_phrase_offsets(f"{offer['cost_value']:.0%}", text),
            )
            for offer in offers
        )
        return [
            (topic, o["policy_id"], None, None)
            for o, pct_match in offer_matches
            if pct_match or find_phrase_offsets(o["policy_name"], text)
        ]
    numbers = numbers_in(text)
    count = next(
        (number for number in numbers if number[1]), (10 if topic == "budget" else 20,)
    )
    amount = next((number[0] for number in numbers if number is not count), 5000.0)
    return (
        [(topic, None, amount if topic == "budget" else None, int(count[0]))]
        if topic
        else []
    )


def test_extract_numbers_parses_us_and_european_formats(spark):
    cases = {
        "1500 1,500 1.500, 1.500,00 1.5k $1,5K.": [1500.0] * 6,
        "1,234,567.89 0,5 1.2345": [1234567.89, 0.5, 1.2345],
        "12% 5th 3-4x 1.2.3 2km 7k% 1.50,000": [],
    }
    actual_df = create_local_dataframe(spark, zip(cases), "text string").selectExpr(
        "text", f"{extract_numbers('text')}.value"
    )
    assert dict(actual_df.collect()) == cases


def test_routing_matches_per_question_reference(spark, medium_dir):
    phrases = read_rows(medium_dir, "question_phrases")
    offers = read_rows(medium_dir, "retention_policies")
    questions = {
        ("chat", row["request_id"]): row["question"]
        for row in read_rows(medium_dir, "chat_questions")
    }
    agent_requests = [
        row
        for row in read_rows(medium_dir, "api_requests")
        if row["endpoint"] == "/agent/query"
    ]
    questions |= {("api", row["request_id"]): row["question"] for row in agent_requests}
    fallback_routes = [("unclear", None, None, None)]
    expected = [
        (*key, *route)
        for key, text in questions.items()
        for route in expected_routes(text or "", phrases, offers) or fallback_routes
    ]
    assert_same_rows(
        service.agent_question_routing(spark, medium_dir).collect(), expected
    )


def test_answers_have_expected_topics_status_and_content(spark, small_dir, tmp_path):
    campaign = (
        retention.campaign_call_sheet(spark, small_dir, 1000.0, 3)
        .orderBy("pick_no")
        .collect()
    )
    scores = sorted(
        scoring.batch_scoring(spark, small_dir).collect(),
        key=lambda row: row.customer_id,
    )
    safest_id, riskiest_id = (
        agg_fn(scores, key=lambda row: row.churn_probability).customer_id
        for agg_fn in (min, max)
    )
    first_id = campaign[0].customer_id
    second_id = campaign[1].customer_id
    total_cost = sum(row.cost for row in campaign)
    catalog = Catalog.from_table(read_table(spark, small_dir, "retention_policies"))
    options_df = catalog.options(
        ModelRegistry(spark, small_dir).load().score(read_customers(spark, small_dir))
    )
    (rebate_roi,) = (
        options_df.where("policy_id = 'quarter_rebate' AND risk_segment = 'high'")
        .selectExpr("sum(roi)")
        .first()
    )
    # Each case is (question, expected topics, expected status, expected answer substring).
    cases = [
        (
            f"How likely is {first_id} to leave?",
            "risk",
            "answered",
            f"{100 * campaign[0].churn_probability:.1f}%",
        ),
        (f"Why might {first_id.lower()} leave?", "reasons", "answered", "Main factors"),
        (
            "Notes. " * 3000 + f"Which offer suits {first_id}?",
            "offer",
            "answered",
            f"${campaign[0].roi:,.2f}",
        ),
        (f"¿Qué oferta hay para {first_id}?", "offer", "answered", "La mejor oferta"),
        (f"{first_id}?", "profile,risk,reasons,offer", "answered", "Contract: "),
        (
            f"Compare the risk of {first_id}, {second_id} and {first_id}",
            "risk",
            "answered",
            "churn probability",
        ),
        (
            "Show the account 00000-NOONE",
            "profile",
            "unknown_customer",
            "no customer 00000-NOONE",
        ),
        (
            "Allocate $1k to the top 3 customers",
            "budget",
            "answered",
            f"contact 3 for ${total_cost:,.2f}",
        ),
        (
            "Spend 1000 on 3 customers, and say why",
            "budget",
            "answered",
            f"%; {campaign[0].factor_1} ",
        ),
        (
            "The budget this month is 750, who comes first?",
            "budget",
            "answered",
            "With $750.00 for at most 10 ",
        ),
        (
            "Hay un presupuesto de 2.000, ¿a quién?",
            "budget",
            "answered",
            "Con $2,000.00 ",
        ),
        (
            "Given $2,500 for 30 days, whom do we call first?",
            "budget",
            "answered",
            "With $2,500.00 ",
        ),
        ("The budget is 0", "budget", "answered", "contact 0 for $0.00"),
        ("Our budget is 400, or maybe 900", "unclear", "unclear", "single amount"),
        (
            "Name 1 customers with the highest risk",
            "riskiest",
            "answered",
            f"1 highest churn risks: {riskiest_id} (",
        ),
        (
            "Who is most unlikely to go?",
            "safest",
            "answered",
            f"20 lowest churn risks: {safest_id} (",
        ),
        (
            "What if high-risk customers got a 16% discount?",
            "what_if",
            "answered",
            f"return ${rebate_roi:,.2f}.",
        ),
        (
            "What if everyone got a 99% discount?",
            "unclear",
            "unclear",
            "offers in force: Welcome credit",
        ),
        ("Nice weather today", "unclear", "unclear", "Ask about"),
        (None, "unclear", "unclear", "Ask about"),
        ("How do we spend 300?", "budget", "answered", "With $300.00 "),
        (
            "And the risk?",
            "risk",
            "answered",
            f"{100 * campaign[0].churn_probability:.1f}%",
        ),
    ]
    request_rows = [
        {"request_id": n, "endpoint": "/agent/query", "question": case[0]}
        for n, case in enumerate(cases)
    ]
    request_rows[-2:] = [
        {**request, "customer_id": first_id} for request in request_rows[-2:]
    ]
    answers = service.agent_question_answers(
        spark, copy_tables(small_dir, tmp_path, api_requests=2 * request_rows)
    ).collect()

    assert sorted(row.request_id for row in answers) == sorted([*range(len(cases)), 5])
    for row in answers:
        _, topics, status, substring = cases[row.request_id]
        assert (row.topics, row.status) == (
            topics,
            status,
        ) and substring in row.answer, row


def test_long_answers_are_paginated_without_loss_or_duplicates(
    spark, medium_dir, tmp_path
):
    texts = [
        "List the top 1550 by risk",
        "Spread $900k over 1,200 customers",
        "Show the top 9k safest",
    ]
    question_rows = [
        {"request_id": request_id, "question": text}
        for request_id, text in enumerate(texts)
    ]
    answers_pdf = service.chat_question_answers(
        spark, copy_tables(medium_dir, tmp_path, chat_questions=question_rows)
    ).toPandas()
    by_request = (
        answers_pdf.assign(ids=answers_pdf.answer.str.findall(r"\d{5}-[A-Z]{5}"))
        .explode("ids")
        .groupby("request_id")
    )
    assert (
        by_request.ids.nunique().tolist()
        == by_request.size().tolist()
        == [1550, 1200, 5000]
    )
    assert by_request.page.max().tolist() == [16, 12, 50]


def test_chat_answers_stay_within_budget(spark, small_dir):
    routed_df = service.agent_question_routing(spark, small_dir).where(
        "source = 'chat' AND topic = 'budget'"
    )
    answers = (
        service.chat_question_answers(spark, small_dir)
        .join(routed_df, "request_id")
        .collect()
    )
    assert len(answers) >= routed_df.count() > 0
    for row in answers:
        stated_budget, cost, _ = (
            float(amount.replace(",", ""))
            for amount in re.findall(r"\$([\d,]+\.\d\d)", row.answer)
        )
        assert cost <= stated_budget == pytest.approx(row.budget)
