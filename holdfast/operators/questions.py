"""Answer retention managers' natural-language questions in English or Spanish.

Questions are classified by keyword. Answers are rendered from fixed templates using the same operators as the batch
jobs, so they only state what the data supports. Each answer reports the budget and list length it used, and long lists
are paginated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from holdfast.functions.money import cents, cents_to_dollars
from holdfast.functions.risk import format_percent
from holdfast.functions.sql import array_of, literal
from holdfast.operators.budget import DEFAULT_BUDGET
from holdfast.operators.lookup import join_customers
from holdfast.operators.offers import Catalog
from holdfast.operators.ordered import rank_top_n
from holdfast.operators.reshape import to_aliased_columns
from holdfast.operators.routing import CUSTOMER_TOPICS, parse_questions
from holdfast.runtime import broadcast_if_small, materialize

PAGE_SIZE = 100

# Regex patterns for the word stems that identify each topic.
_TOPIC_PATTERNS = {
    "profile": r"profile|accounts?\b|senior|contract|tenure|services|perfil|cuenta|contrato",
    "risk": "risk|likel|probab|chance|score|riesgo",
    "reasons": "why|reason|explain|factor|por qu[eé]|raz[oó]n|motivo|expl[ií]ca",
    "offer": r"offer|recommend|intervention|action|discount|should|we do\b|oferta|ofrec|recom[ie]|descuento|conviene",
    "what_if": r"what if|what would|suppose|if (?:I|we) (?:offer|give)|y si\b|discount|descuento|[0-9]%",
    "budget": r"budgets?\b|allocate|spend\b|spread\b|(?:call|contact) first|presupuesto|asigna|reparte",
    "safest": "safest|lowest (?:churn )?risk|least (?:likely|risk)|unlikely|menor riesgo",
    "riskiest": "riskiest|(?:highest|most|by) (?:churn )?risk|most likely|at.risk|mayor riesgo",
}
_SPANISH_PATTERN = r"¿|\b(qué|cuál|quién|cómo|cliente|clientes|riesgo|oferta|perfil|presupuesto|conviene)\b"
_SEGMENT_PATTERNS = {
    "high": "high.risk|riskiest|alto",
    "medium": "medium.risk|medio",
    "low": "low.risk|safest|bajo",
}

# Format strings as (English, Spanish) pairs.
_ANSWER_TEMPLATES = {
    "profile": (
        "Contract: %s, tenure: %s months, internet: %s, payment: %s, monthly charge: %s.",
        "Contrato: %s, antigüedad: %s meses, internet: %s, pago: %s, cargo mensual: %s.",
    ),
    "risk": (
        "The churn probability is %s (segment: %s).",
        "La probabilidad de baja es del %s (segmento: %s).",
    ),
    "reasons": (
        "Main factors, in log-odds: %s.",
        "Factores principales, en log-odds: %s.",
    ),
    "offer": (
        "The best offer is %s: it costs %s and is expected to return %s.",
        "La mejor oferta es %s: cuesta %s y su retorno esperado es de %s.",
    ),
    "loss": ("It is not expected to pay off.", "No se espera que compense."),
    "no_offer": (
        "No offer is open to this customer.",
        "No hay ninguna oferta para este cliente.",
    ),
    "unknown_customer": ("There is no customer %s.", "No existe el cliente %s."),
    "budget": (
        "With %s for at most %s customers, contact %s for %s, with an expected return of %s: %s.",
        "Con %s para un máximo de %s clientes, contacte a %s por %s, con un retorno esperado de %s: %s.",
    ),
    "riskiest": (
        "The %s highest churn risks: %s.",
        "Los %s mayores riesgos de baja: %s.",
    ),
    "safest": ("The %s lowest churn risks: %s.", "Los %s menores riesgos de baja: %s."),
    "what_if": (
        "Given to all %s eligible customers (risk: %s), %s costs %s and is expected to return %s.",
        "Para los %s clientes aptos (riesgo: %s), %s cuesta %s y su retorno esperado es de %s.",
    ),
    "which_amount": (
        "Please name a single amount as the budget.",
        "Indique un solo importe como presupuesto.",
    ),
    "which_offer": (
        "Please name one of the offers in force: %s.",
        "Indique una de las ofertas vigentes: %s.",
    ),
    "which_topic": (
        "Ask about a customer's profile, risk, reasons or offer, or about a budget or the riskiest customers.",
        "Pregunte por el perfil, riesgo, motivos u oferta de un cliente, por un presupuesto o por los de mayor riesgo.",
    ),
}

_FACTORS_TEXT_EXPR = "array_join(transform(factors, one -> format_string('%s %+.2f', one.feature, one.attribution)), ', ')"


def classify_questions(questions: DataFrame, catalog: Catalog) -> DataFrame:
    """Classify each ``question`` by ``kind`` and ``language``, with the fields extracted by ``parse_questions``.

    ``kind`` is ``customer``, a topic about the whole customer base, or ``unclear`` (no topic, multiple possible
    budgets, or no active offer to price). The request's ``customer_id`` is used only as a fallback, when the question
    mentions no customer and is not about the whole customer base.
    """
    segments = array_of(
        f"IF({_keyword_match_expr(pattern)}, '{segment}', NULL)"
        for segment, pattern in _SEGMENT_PATTERNS.items()
    )
    derived_cols = to_aliased_columns(
        language=f"IF(question RLIKE r'(?iU){_SPANISH_PATTERN}', 'es', 'en')",
        segments=f"array_compact({segments})",
    )
    has_topic = {
        topic: _keyword_match_expr(pattern)
        for topic, pattern in _TOPIC_PATTERNS.items()
    }
    parsed = parse_questions(
        questions.select("request_id", "customer_id", "question", *derived_cols),
        has_topic,
        catalog,
    )
    fallback_ids = "array_compact(array(nullif(customer_id, '')))"
    budget_amounts = "filter(amounts, one -> one.is_dollars OR NOT array_contains(amounts.is_dollars, true))"
    resolved = parsed.withColumns(
        {
            "customer_ids": expr(
                f"IF(size(customer_ids) = 0 AND base_topic IS NULL, {fallback_ids}, customer_ids)"
            ),
            "amounts": expr(f"array_distinct({budget_amounts}.value)"),
        }
    )
    return resolved.selectExpr(
        "* EXCEPT (customer_id, amounts, top_n)",
        "INT(least(top_n, 2147483647)) AS max_customers",
        f"{cents(f'least(coalesce(get(amounts, 0), {literal(DEFAULT_BUDGET)}), 1e13)')} AS budget_cents",
        """CASE WHEN size(customer_ids) > 0 THEN 'customer'
                WHEN base_topic = 'budget' AND size(amounts) > 1 THEN 'unclear'
                WHEN base_topic = 'what_if' AND size(offers) = 0 THEN 'unclear'
                ELSE coalesce(base_topic, 'unclear') END AS kind""",
    )


def explode_customer_mentions(questions: DataFrame) -> DataFrame:
    """Return one row per question and mentioned customer."""
    return questions.selectExpr(
        "request_id", "language", "topics", "explode(customer_ids) AS customer_id"
    )


def answer_customer_questions(
    questions: DataFrame, customer_details: DataFrame
) -> DataFrame:
    """Answer customer questions from scored customers with their best offer and ``factors``.

    A question with no topic defaults to all customer topics.
    """
    offer = _render_template(
        "offer",
        "policy_name",
        _format_currency(cents_to_dollars("cost_cents")),
        _format_currency(cents_to_dollars("roi_cents")),
    )
    warning = f"IF(roi_cents <= 0, {_render_template('loss')}, NULL)"
    sentences = {
        "profile": _render_template(
            "profile",
            "contract",
            "tenure",
            "internet_service",
            "payment_method",
            _format_currency("monthly_charges"),
        ),
        "risk": _render_template(
            "risk", format_percent("churn_probability"), "risk_segment"
        ),
        "reasons": _render_template("reasons", _FACTORS_TEXT_EXPR),
        "offer": f"nvl2(policy_name, concat_ws(' ', {offer}, {warning}), {_render_template('no_offer')})",
    }
    selected_sentences = ", ".join(
        f"IF(array_contains(covered, '{topic}'), {sentence}, NULL)"
        for topic, sentence in sentences.items()
    )
    return (
        join_customers(
            explode_customer_mentions(questions), customer_details, "request_id"
        )
        .selectExpr(
            "*",
            f"IF(size(topics) > 0, topics, {literal(list(CUSTOMER_TOPICS))}) AS covered",
        )
        .selectExpr(
            "request_id",
            "customer_id",
            "language",
            "array_join(covered, ',') AS topics",
            "nvl2(churn_probability, 'answered', 'unknown_customer') AS status",
            "1 AS page",
            f"nvl2(churn_probability, concat_ws(' ', {selected_sentences}), {_render_template('unknown_customer', 'customer_id')}) AS answer",
            "churn_probability",
            "risk_segment",
            "policy_id",
        )
    )


def answer_budget_questions(questions: DataFrame, allocations: DataFrame) -> DataFrame:
    """Answer which customers to target and why, using each distinct budget's allocations and their ``factors``."""
    plan_keys = ["budget_cents", "max_customers"]
    entry_expr = f"concat(customer_id, ' (', policy_name, '; ', {format_percent('churn_probability')}, '; ', {_FACTORS_TEXT_EXPR}, ')')"
    pages = _paginate(
        allocations,
        plan_keys,
        "pick_no",
        entry_expr,
        cost="sum(cost_cents)",
        roi="sum(roi_cents)",
    )
    plan_window = f"OVER (PARTITION BY {', '.join(plan_keys)})"
    totals = {
        name: expr(f"coalesce(sum({name}) {plan_window}, 0)")
        for name in ("listed", "cost", "roi")
    }
    budget, cost, roi = (
        _format_currency(cents_to_dollars(name))
        for name in ("budget_cents", "cost", "roi")
    )
    answer = _render_template(
        "budget",
        budget,
        "max_customers",
        "listed",
        cost,
        roi,
        "array_join(entries, ', ')",
    )
    return _build_response(
        questions.join(broadcast_if_small(pages.withColumns(totals), 5000), plan_keys),
        answer,
        "page",
    )


def answer_ranking_questions(
    questions: DataFrame, scored: DataFrame, kind: str, max_rank: int
) -> DataFrame:
    """Answer ranking questions with a paginated list of the ``riskiest`` or ``safest`` customers."""
    order_by = [
        desc("churn_probability") if kind == "riskiest" else "churn_probability",
        "customer_id",
    ]
    ranked = rank_top_n(
        scored.select("customer_id", "churn_probability"), "place", order_by, max_rank
    )
    pages = materialize(
        _paginate(
            ranked,
            [],
            "place",
            f"concat(customer_id, ' (', {format_percent('churn_probability')}, ')')",
        )
    )
    (num_ranked,) = pages.selectExpr("coalesce(sum(listed), 0)").first()
    requested_pages = questions.selectExpr(
        "*", f"least(max_customers, {num_ranked}) AS length"
    ).selectExpr(
        "*",
        f"explode(sequence(1, INT(greatest(length - 1, 0) DIV {PAGE_SIZE}) + 1)) AS page",
    )
    entries_expr = f"array_join(slice(coalesce(entries, array()), 1, length - (page - 1) * {PAGE_SIZE}), ', ')"
    return _build_response(
        requested_pages.join(broadcast_if_small(pages, 5000), "page", "left"),
        _render_template(kind, "length", entries_expr),
        "page",
    )


def answer_offer_questions(questions: DataFrame, what_if: DataFrame) -> DataFrame:
    """Report each mentioned offer's cost and ROI for the mentioned risk segments, defaulting to all segments."""
    match_condition = "one.policy_id = policy_id AND (size(segments) = 0 OR array_contains(segments, one.risk_segment))"
    priced = (
        questions.selectExpr("*", "explode(offers) AS policy_id")
        .withColumn(
            "outcomes",
            what_if.selectExpr("sort_array(collect_list(struct(*)))").scalar(),
        )
        .withColumn("outcomes", expr(f"filter(outcomes, one -> {match_condition})"))
    )
    eligible_count, cost, roi = (
        f"aggregate(outcomes, 0D, (total, one) -> total + one.{name})"
        for name in ("eligible_customers", "total_cost", "total_roi")
    )
    template_args = (
        f"BIGINT({eligible_count})",
        "array_join(outcomes.risk_segment, ', ')",
        "policy_id",
        _format_currency(cost),
        _format_currency(roi),
    )
    return _build_response(
        priced, _render_template("what_if", *template_args), "1", "policy_id"
    )


def request_clarification(questions: DataFrame, catalog: Catalog) -> DataFrame:
    """Respond to unclear questions by asking for a single budget, an active offer or a supported topic."""
    offer_prompt = _render_template(
        "which_offer", literal(", ".join(offer.policy_name for offer in catalog.offers))
    )
    cases = f"WHEN 'budget' THEN {_render_template('which_amount')} WHEN 'what_if' THEN {offer_prompt} ELSE {_render_template('which_topic')}"
    return _build_response(questions, f"CASE base_topic {cases} END", "1")


def _paginate(
    df: DataFrame, keys: list[str], rank_col: str, entry_expr: str, **aggregates: str
) -> DataFrame:
    """Group rows into pages of ordered ``entries``, counted in ``listed``. A null rank produces an empty page."""
    page_cols = to_aliased_columns(
        page=f"INT((coalesce({rank_col}, 1) - 1) DIV {PAGE_SIZE}) + 1"
    )
    entries = (
        f"sort_array(collect_list(struct({rank_col}, {entry_expr} AS entry))).entry"
    )
    return df.groupBy(*keys, *page_cols).agg(
        *to_aliased_columns(entries=entries, listed=f"count({rank_col})", **aggregates)
    )


def _build_response(
    questions: DataFrame, answer: str, page: str, *extra_cols: str
) -> DataFrame:
    status = "IF(kind = 'unclear', kind, 'answered') AS status"
    return questions.selectExpr(
        "request_id",
        "language",
        "kind AS topics",
        status,
        f"{page} AS page",
        f"{answer} AS answer",
        *extra_cols,
    )


def _keyword_match_expr(pattern: str) -> str:
    return rf"question RLIKE r'(?iU)(?<!\p{{L}})(?:{pattern})'"


def _format_currency(amount: str) -> str:
    return f"concat(IF({amount} < 0, '-$', '$'), format_number(abs({amount}), 2))"


def _render_template(template_name: str, *values: str) -> str:
    english, spanish = map(literal, _ANSWER_TEMPLATES[template_name])
    format_args = "".join(f", coalesce(STRING({value}), '?')" for value in values)
    return f"format_string(IF(language = 'es', {spanish}, {english}){format_args})"
