"""The chat bot's request flow as DataFrame operators.

Messages are deduplicated and validated, merged into requests by a
five-second buffer, routed (commands) or classified (category, time range,
district), completed from the chat's recent requests, resolved to a search
window, matched against the catalog and rendered as a Markdown reply.

Per-chat sequence logic uses the skew-safe helpers of
:mod:`cartelera.operators.sequences`: one group chat sends about a tenth of
all messages, so no window is partitioned by chat alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartelera.functions.dates import DIAS_SEMANA, MESES, LOCAL_OFFSET_HOURS, local_date, local_to_utc
from cartelera.functions.text import WS_CLASS, fold, has_visible
from cartelera.operators.sequences import prior_rows
from cartelera.sources.tables import staged

BUFFER_SECONDS = 5
MEMORY_TURNS = 2
MATCH_LIMIT = 10
SHOWN = 8
MAX_REPLY = 4000
MIN_REPLY_LEN = 20
RATE_LIMIT = 20

FALLBACK_REPLY = "Tuve un problema procesando tu pedido, probá de nuevo en un rato"
NO_RESULTS = "No encontré eventos para esa búsqueda. ¿Probamos con otra categoría o fecha?"
MISSING_FIELD = "Ver en el link"
ALL_CATEGORIES = "todas las categorías"
ANY_CATEGORY = "\u0000*"
ANY_ZONE = "\u0000*"

# Canned replies of the three bot commands.
COMMAND_REPLIES = {
    "/start": "¡Hola! Soy el bot de eventos. Contame qué tenés ganas de hacer y cuándo, "
              "por ejemplo: 'un recital este finde en el centro'.",
    "/help": "Pedime eventos por categoría (shows, electrónica, cultura, gastronomía, deportes), "
             "fecha (hoy, este finde, esta semana o un día) y zona. /metrics muestra el uso del bot.",
    "/metrics": "Resumen de uso del bot: consultá el tablero de métricas.",
}

# Intent keywords, tested in this order; the first rule that matches wins.
CATEGORY_RULES = [
    ("electronica", ["electronica", "techno", "house", "dj", "rave"]),
    ("shows", ["recital", "concierto", "show", "musica en vivo", "rock", "cuarteto", "banda"]),
    ("gastronomia", ["gastronom", "comida", "comer", "cerveza", "vino"]),
    ("deportes", ["maraton", "futbol", "correr", "yoga", "deporte", "torneo"]),
    ("cultura", ["teatro", "muestra", "cine", "arte", "museo", "obra"]),
]
DATE_RULES = [
    ("hoy", ["hoy", "esta noche"]),
    ("finde", ["finde", "fin de semana"]),
    ("semana", ["semana"]),
]

_WORD_START = r"(?:^|[^\p{L}\p{N}])"
_MESES_RE = "|".join(MESES + ["setiembre"])
_DIAS_RE = "|".join(DIAS_SEMANA)
DAY_OF_MONTH_RE = _WORD_START + rf"(\d{{1,2}}) de ({_MESES_RE})"
WEEKDAY_DAY_RE = _WORD_START + rf"(?:{_DIAS_RE}) (\d{{1,2}})"


# ---------------------------------------------------------------- intake

def valid_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id with a chat id and visible text."""
    ok = (
        F.col("chat_id").isNotNull() & has_visible(F.col("chat_id"))
        & F.col("text").isNotNull() & has_visible(F.col("text"))
    )
    return messages.filter(ok).select("message_id", "chat_id", "ts", "text").dropDuplicates(["message_id"])


def debounce_messages(valid: DataFrame, gap_seconds: int = BUFFER_SECONDS) -> DataFrame:
    """Merge each chat's messages typed at most ``gap_seconds`` apart into one request.

    Messages are first merged within an hour of a chat. Only an hour's first and last group can go on in
    another hour, so a chat's second pass sees two groups an hour at most, and no text is joined to its own chat.
    """
    limit = gap_seconds * 1_000_000
    hour = ["chat_id", "_hour"]

    def group(first: Column, last: Column, order: WindowSpec) -> Column:
        gap = F.unix_micros(first) - F.unix_micros(F.lag(last).over(order))
        return F.coalesce((gap > limit).cast("int"), F.lit(1))

    in_hour = Window.partitionBy(*hour).orderBy("ts", "message_id")
    groups = valid.filter(F.col("ts").isNotNull()).withColumn("_hour", F.date_trunc("hour", "ts")) \
        .withColumn("_new", group(F.col("ts"), F.col("ts"), in_hour)) \
        .withColumn("_group", F.sum("_new").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*hour, "_group").agg(F.collect_list(F.struct("ts", "message_id", "text")).alias("_items"),
                                      F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    inner = (F.col("_group") > 1) & (F.col("_group") < F.max("_group").over(Window.partitionBy(*hour)))
    groups = groups.withColumn("_inner", F.when(inner, F.struct("_hour", "_group")))

    over_hours = Window.partitionBy("chat_id", "_inner").orderBy("_first")
    merged = groups.select("chat_id", "_inner", "_first", "_last", "_items") \
        .withColumn("_new", group(F.col("_first"), F.col("_last"), over_hours)) \
        .withColumn("_request", F.sum("_new").over(over_hours.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("chat_id", "_inner", "_request").agg(F.sort_array(F.flatten(F.collect_list("_items"))).alias("_items"))
    return _requests(merged)


def merge_sessions(sessionized: DataFrame) -> DataFrame:
    """One request per (chat, session): texts joined in order, last message's id and time."""
    item = F.struct("ts", "message_id", "text")
    return _requests(sessionized.groupBy("chat_id", "_session").agg(F.sort_array(F.collect_list(item)).alias("_items")))


def _requests(merged: DataFrame) -> DataFrame:
    """Requests of ``(chat_id, _items)``, the messages of each in order."""
    first, last = F.col("_items")[0], F.element_at("_items", -1)
    return merged.select(
        last["message_id"].alias("message_id"),
        "chat_id",
        last["ts"].alias("ts"),
        first["ts"].alias("primer_ts"),
        F.array_join(F.col("_items.text"), " ").alias("texto"),
        F.size("_items").cast("int").alias("n_mensajes"),
        F.regexp_replace(first["text"], f"^[{WS_CLASS}]+", "").startswith("/").alias("es_comando"),
    )


def command_token(texto: Column) -> Column:
    """First token, lower-cased, without any '@bot' suffix."""
    tok = F.regexp_extract(texto, f"^[{WS_CLASS}]*([^{WS_CLASS}]+)", 1)
    return F.regexp_replace(F.lower(tok), "@.*$", "")


def _reply_map() -> Column:
    return F.create_map(*[x for k, v in COMMAND_REPLIES.items() for x in (F.lit(k), F.lit(v))])


def route_commands(requests: DataFrame) -> DataFrame:
    """Requests whose first token is one of the three commands, with the canned reply."""
    tok = command_token(F.col("texto"))
    return requests.filter(tok.isin(*COMMAND_REPLIES)).select(
        "message_id", "chat_id", "ts", tok.alias("comando"), _reply_map()[tok].alias("respuesta")
    )


def unrouted(requests: DataFrame) -> DataFrame:
    return requests.filter(~command_token(F.col("texto")).isin(*COMMAND_REPLIES))


# ---------------------------------------------------------------- intent

def _keyword_re(words: list[str]) -> str:
    return _WORD_START + "(?:" + "|".join(words) + ")"


def _first_rule(text: Column, rules: list[tuple[str, list[str]]]) -> Column:
    out = None
    for label, words in rules:
        cond = text.rlike(_keyword_re(words))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def _tokens(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, r"[^\p{L}\p{N}]+", " "))


def districts(eventos: DataFrame) -> DataFrame:
    """Distinct folded districts: the part of ``ubicacion`` after its last comma."""
    part = F.regexp_extract(F.col("ubicacion"), r"([^,]*)$", 1)
    d = F.trim(fold(part))
    return (
        eventos.select(d.alias("zona")).filter(F.length("zona") > 0).distinct()
        .select("zona", _tokens(F.col("zona")).alias("_zkey"),
                F.size(F.split(_tokens(F.col("zona")), " ")).alias("_zwords"))
        .filter(F.length("_zkey") > 0)
    )


def _find_zona(requests: DataFrame, zonas: DataFrame) -> DataFrame:
    """Earliest district occurring as whole words in each request, ties to the longest.

    Each word is equi-joined to the first words of the districts, and only where one begins are the words
    after it compared: no request-by-district pairs are formed.
    """
    # The outer form, as the plain one also splits every text in a filter below.
    words = requests.select("message_id", F.split(_tokens(F.col("_norm")), " ").alias("_w")) \
        .select("message_id", "_w", F.posexplode_outer("_w").alias("_p", "_word"))
    named = zonas.select("zona", "_zkey", "_zwords", F.substring_index("_zkey", " ", 1).alias("_word"))
    rest = F.array_join(F.slice("_w", F.col("_p") + 1, F.col("_zwords")), " ")
    hits = words.join(named, "_word").filter((F.col("_zwords") == 1) | (rest == F.col("_zkey")))
    best = hits.groupBy("message_id").agg(
        F.min(F.struct(F.col("_p"), (-F.length("zona")).alias("_l"), F.col("zona"))).alias("_b")
    )
    return best.select("message_id", F.col("_b.zona").alias("zona"))


def classify_intent(requests: DataFrame, eventos: DataFrame) -> DataFrame:
    """Category, date label and district of each unrouted request."""
    base = unrouted(requests).withColumn("_norm", fold(F.col("texto")))
    puntual = F.col("_norm").rlike(DAY_OF_MONTH_RE) | F.col("_norm").rlike(WEEKDAY_DAY_RE)
    fecha = _first_rule(F.col("_norm"), DATE_RULES).when(puntual, F.lit("puntual"))
    labelled = base.select(
        "message_id", "chat_id", "ts", "texto", "_norm",
        _first_rule(F.col("_norm"), CATEGORY_RULES).alias("categoria"),
        fecha.alias("fecha"),
    )
    zonas = _find_zona(labelled, districts(eventos))
    return labelled.join(zonas, "message_id", "left").select(
        "message_id", "chat_id", "ts", "texto", "categoria", "fecha", "zona",
        (F.col("categoria").isNull() & F.col("fecha").isNull()).alias("ambiguo"),
    )


def conversation_context(intents: DataFrame, turns: int = MEMORY_TURNS) -> DataFrame:
    """Fill a request's missing fields from the chat's previous ``turns`` requests."""
    fields = ["categoria", "fecha", "zona"]
    p = prior_rows(intents, ["chat_id"], ["ts", "message_id"], fields, turns)
    filled = {}
    for f in fields:
        latest_first = [F.try_element_at(F.col("_prior"), F.lit(-i))[f] for i in range(1, turns + 1)]
        filled[f] = F.coalesce(F.col(f), *latest_first)
    heredado = F.lit(False)
    for f in fields:
        heredado = heredado | (F.col(f).isNull() & filled[f].isNotNull())
    out = p.select(
        "message_id", "chat_id", "ts", "texto",
        *[filled[f].alias(f) for f in fields],
        heredado.alias("heredado"),
    )
    return out.select(
        "message_id", "chat_id", "ts", "texto", *fields,
        (F.col("categoria").isNull() & F.col("fecha").isNull()).alias("ambiguo"), "heredado",
    )


# ---------------------------------------------------------------- search

def _local_midnight(d: Column) -> Column:
    return local_to_utc(F.to_timestamp(d))


def _date(y: Column, m: Column, d: Column) -> Column:
    zero = F.lit(0)
    return F.to_date(F.call_function("try_make_timestamp", y, m, d, zero, zero, zero))


def _named_day(texto: Column, d: Column) -> Column:
    """The day named in a request ('12 de abril' or 'sábado 6'), first on or after ``d``."""
    norm = fold(texto)
    dom_day = F.regexp_extract(norm, DAY_OF_MONTH_RE, 1)
    dom_mes = F.regexp_extract(norm, DAY_OF_MONTH_RE, 2)
    mes = F.when(dom_mes == "setiembre", F.lit(9)).otherwise(
        F.array_position(F.array(*[F.lit(m) for m in MESES]), dom_mes).cast("int"))
    day = F.when(dom_day != "", dom_day.cast("int"))
    y = F.year(d)
    by_month = F.coalesce(*[F.when(c >= d, c) for c in (
        _date(y, mes, day), _date(y + 1, mes, day), _date(y + 2, mes, day), _date(y + 3, mes, day),
        _date(y + 4, mes, day))])
    wd_txt = F.regexp_extract(norm, WEEKDAY_DAY_RE, 1)
    wd_day = F.when(wd_txt != "", wd_txt.cast("int"))
    first_of_month = F.trunc(d, "month")
    by_day = F.coalesce(*[F.when(c >= d, c) for c in [
        _date(F.year(F.add_months(first_of_month, k)), F.month(F.add_months(first_of_month, k)), wd_day)
        for k in range(0, 4)]])
    return F.when(dom_day != "", by_month).when(wd_day.isNotNull(), by_day)


def resolve_date_range(context: DataFrame) -> DataFrame:
    """Search window [desde, hasta) in UTC for each clear request (local-time rules)."""
    # The named day is a column of its own, so that its many tries are made once, and for such requests only.
    d = local_date(F.col("ts"))
    clear = context.filter(F.col("ambiguo") == F.lit(False)).select(
        "message_id", "ts", "fecha", F.when(F.col("fecha") == "puntual", _named_day(F.col("texto"), d)).alias("_named"))
    dow = F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    days_to_monday = F.when(dow == 1, 1).otherwise(9 - dow)
    next_monday = F.date_add(d, days_to_monday)
    friday = F.date_add(d, F.when(dow.between(2, 5), 6 - dow).otherwise(0))
    weekend = dow.isin(6, 7, 1)
    named = F.col("_named")
    ts = F.col("ts")
    f = F.col("fecha")
    desde = (
        F.when(f == "finde", F.when(weekend, ts).otherwise(_local_midnight(friday)))
        .when((f == "puntual") & named.isNotNull(), F.greatest(ts, _local_midnight(named)))
        .otherwise(ts)
    )
    hasta = (
        F.when(f == "hoy", _local_midnight(F.date_add(d, 1)))
        .when(f.isin("finde", "semana"), _local_midnight(next_monday))
        .when((f == "puntual") & named.isNotNull(), _local_midnight(F.date_add(named, 1)))
    )
    return clear.select("message_id", desde.alias("desde"), hasta.alias("hasta"))


def _event_keys(events: DataFrame, zonas: DataFrame) -> DataFrame:
    """Event rows keyed by category and district, with wildcard copies.

    Every event appears under its category and under the any-category key,
    each once with the any-district key and once per requested district its
    folded venue contains. Containment is found once per distinct venue, by an
    equi-join of the venue's substrings (only of the lengths the districts
    have) to the districts, so no event is paired with every district.
    """
    lengths = sorted({r[0] for r in zonas.select(F.length("_zona")).distinct().collect() if r[0]})
    keyed = events.withColumn("_zona", F.lit(ANY_ZONE))
    if lengths:
        u = F.col("_ubic")

        def of_length(n: int) -> Column:
            starts = F.sequence(F.lit(1), F.length(u) - n + 1)
            return F.when(F.length(u) >= n, F.transform(starts, lambda p: F.substr(u, p, F.lit(n)))) \
                .otherwise(F.array().cast("array<string>"))

        subs = F.flatten(F.array(*[of_length(n) for n in lengths]))
        venues = events.select("_ubic").distinct().select("_ubic", F.explode_outer(F.array_distinct(subs)).alias("_zona"))
        keyed = keyed.unionByName(events.join(venues.join(zonas, "_zona", "left_semi"), "_ubic"))
    keyed = keyed.drop("_ubic")
    return keyed.unionByName(keyed.withColumn("_cat", F.lit(ANY_CATEGORY)))


def _numbered(req: DataFrame, ev: DataFrame) -> DataFrame:
    """Events and requests of each key on one time line, with the number of events up to each row.

    An event's ``_n`` is its own number by (fecha_iso, link); a request's is
    that of the last event before ``desde``. Counts run within an hour of a key
    and are shifted by the events of its earlier hours, so no key is sorted in
    one task.
    """
    key = ["_cat", "_zona", "_hour"]
    line = ev.select("_cat", "_zona", F.col("fecha_iso").alias("_t"), "link", F.lit(1).alias("_event")) \
        .unionByName(req.select("_cat", "_zona", F.col("desde").alias("_t"), "message_id", "hasta",
                                F.lit(0).alias("_event")), allowMissingColumns=True) \
        .withColumn("_hour", F.date_trunc("hour", "_t"))
    so_far = Window.partitionBy(*key).orderBy("_t", "_event", "link").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_cat", "_zona").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = line.groupBy(*key).agg(F.sum("_event").alias("_in_hour")) \
        .select(*key, F.coalesce(F.sum("_in_hour").over(earlier), F.lit(0)).alias("_before"))
    return line.withColumn("_n", F.sum("_event").over(so_far)).join(hours, key) \
        .withColumn("_n", F.col("_n") + F.col("_before")).drop("_hour", "_before")


def match_events(context: DataFrame, windows: DataFrame, eventos: DataFrame, k: int = MATCH_LIMIT) -> DataFrame:
    """The earliest ``k`` fitting catalog events of each clear request (maybe none).

    The events of a (category, district) key are numbered in time order, and
    each request finds the number at which its window starts. The next ``k``
    events are looked up once per distinct number and cut at the window's end,
    so a request meets ``k`` candidates however large the catalog is. A
    request without a category or district uses the wildcard copies of the
    events.
    """
    clear = context.filter(F.col("ambiguo") == F.lit(False)).join(windows, "message_id") \
        .select("message_id", F.coalesce(F.col("categoria"), F.lit(ANY_CATEGORY)).alias("_cat"),
                F.coalesce(F.col("zona"), F.lit(ANY_ZONE)).alias("_zona"), "desde", "hasta")
    clear = staged(clear, "searches")
    events = eventos.filter(F.col("fecha_iso").isNotNull()).select(
        "link", "fecha_iso", F.col("categoria").alias("_cat"), fold(F.col("ubicacion")).alias("_ubic"))
    ev = _event_keys(events, clear.select("_zona").filter(F.col("_zona") != ANY_ZONE).distinct())
    line = staged(_numbered(clear.filter(F.col("desde").isNotNull()), ev), "event_numbers")

    starts = line.filter("_event = 0").select("message_id", "_cat", "_zona", "hasta", F.col("_n").alias("_start"))
    numbers = starts.select("_cat", "_zona", "_start").distinct() \
        .withColumn("_n", F.explode(F.sequence(F.col("_start") + 1, F.col("_start") + k)))
    following = numbers.join(line.filter("_event = 1").select("_cat", "_zona", "_n", "_t", "link"), ["_cat", "_zona", "_n"]) \
        .groupBy("_cat", "_zona", "_start").agg(F.sort_array(F.collect_list(F.struct("_n", "_t", "link"))).alias("_next"))
    fits = F.filter("_next", lambda e: F.col("hasta").isNull() | (e["_t"] < F.col("hasta")))
    # Lists are not moved once they are found: requests with the same list stay together.
    none = F.array().cast("array<string>")
    found = starts.join(following, ["_cat", "_zona", "_start"], "left").select(
        "message_id", F.coalesce(F.transform(fits, lambda e: e["link"]), none).alias("links"))
    timeless = clear.filter(F.col("desde").isNull()).select("message_id", none.alias("links"))
    return found.unionByName(timeless).select("message_id", "links", F.size("links").cast("int").alias("n"))


def list_key(links: Column) -> Column:
    """A short name of a list of links, by which requests with the same events share what is made of them."""
    return F.unhex(F.md5(F.array_join(links, "\n").cast("binary")))


def event_lists(matches: DataFrame) -> DataFrame:
    """``(_list, links)``: each distinct list of events among ``matches`` once, with its :func:`list_key`."""
    return matches.filter("n > 0").groupBy(list_key(F.col("links")).alias("_list")).agg(F.first("links").alias("links"))


def shown_events(matches: DataFrame, shown: int = SHOWN) -> DataFrame:
    """``(_list, _pos, link)``: the first ``shown`` links of each distinct list among ``matches``."""
    return event_lists(matches).select("_list", F.posexplode(F.slice("links", 1, shown)).alias("_pos", "link"))


def with_reply_text(requests: DataFrame, matches: DataFrame, eventos: DataFrame,
                    shown: int = SHOWN, max_chars: int = MAX_REPLY) -> DataFrame:
    """``requests`` with ``texto_plantilla`` in place of ``_list``, the :func:`list_key` of their links.

    The events of a list are written out once, however many requests found them.
    """
    def field(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(MISSING_FIELD))

    block = F.concat_ws(
        "\n",
        F.concat(F.lit(". ["), field("titulo"), F.lit("]("), field("link"), F.lit(")")),
        F.concat(F.lit("   📅 "), field("fecha_original")),
        F.concat(F.lit("   📍 "), field("ubicacion")),
        F.concat(F.lit("   📝 "), field("descripcion")),
    )
    missing = F.concat_ws("\n", F.concat(F.lit(". ["), F.lit(MISSING_FIELD), F.lit("]("), field("link"), F.lit(")")),
                          *[F.lit(f"   {sign} {MISSING_FIELD}") for sign in "📅📍📝"])
    bodies = shown_events(matches, shown).join(eventos.select("link", block.alias("_b")), "link", "left") \
        .select("_list", "_pos", F.concat((F.col("_pos") + 1).cast("string"), F.coalesce("_b", missing)).alias("_b")) \
        .groupBy("_list").agg(F.sort_array(F.collect_list(F.struct("_pos", "_b"))).alias("_bl")) \
        .select("_list", F.array_join(F.col("_bl._b"), "\n\n").alias("_body"))
    header = F.concat(F.lit("🎉 *Eventos de "), F.coalesce(F.col("categoria"), F.lit(ALL_CATEGORIES)), F.lit("*"))
    extra = F.format_string("_Y hay %d eventos más. ¿Querés que te muestre más?_", F.col("n") - shown)
    listing = F.concat(header, F.lit("\n\n"), F.col("_body"),
                       F.when(F.col("n") > shown, F.concat(F.lit("\n\n"), extra)).otherwise(F.lit("")))
    texto = F.when(F.col("n") == 0, F.lit(NO_RESULTS)).otherwise(listing)
    return requests.join(bodies, "_list", "left").withColumn("texto_plantilla", F.substring(texto, 1, max_chars)) \
        .drop("_list", "_body")


def render_replies(matches: DataFrame, context: DataFrame, eventos: DataFrame,
                   shown: int = SHOWN, max_chars: int = MAX_REPLY) -> DataFrame:
    """Numbered Markdown list of the first ``shown`` matched events, or the no-results text."""
    asked = matches.select("message_id", "n", list_key(F.col("links")).alias("_list")) \
        .join(context.select("message_id", "categoria"), "message_id", "left")
    return with_reply_text(asked, matches, eventos, shown, max_chars) \
        .select("message_id", F.col("texto_plantilla").alias("texto"))


# ---------------------------------------------------------------- replies

def validate_llm_output(replies: DataFrame, marca: str | None = None,
                        min_len: int = MIN_REPLY_LEN) -> DataFrame:
    """Accept a reply that is present, longer than ``min_len`` and holds ``marca`` if given."""
    ok = F.col("output").isNotNull() & (F.length("output") > min_len)
    if marca is not None:
        ok = ok & F.col("output").contains(marca)
    ok = F.coalesce(ok, F.lit(False))
    return replies.select(
        "message_id", "chat_id", "ts", ok.alias("valido"),
        F.when(ok, F.col("output")).otherwise(F.lit(FALLBACK_REPLY)).alias("respuesta"),
        "output",
    )


def invalid_reply_log_rows(checked: DataFrame) -> DataFrame:
    """One ``llm_respuesta_invalida`` error-log row per rejected reply, with the raw output."""
    from cartelera.operators.catalog import uuid_from

    bad = checked.filter(~F.col("valido"))
    return bad.select(
        uuid_from(F.lit("llm"), F.col("message_id").cast("string"), F.col("ts").cast("string"),
                  F.coalesce("output", F.lit(""))).alias("id"),
        "ts", F.lit("ERROR").alias("level"), F.lit("chat").alias("workflow"),
        F.lit("validar_respuesta").alias("nodo"), F.lit("llm_respuesta_invalida").alias("tipo"),
        F.lit("Respuesta del modelo invalida").alias("mensaje"),
        F.coalesce("output", F.lit("")).alias("detalle"),
    )


def llm_failure_rate_daily(checked: DataFrame) -> DataFrame:
    from cartelera.functions.numeric import ratio_pct

    return checked.groupBy(F.to_date("ts").alias("dia")).agg(
        F.count(F.lit(1)).alias("respuestas"),
        F.count(F.when(~F.col("valido"), 1)).alias("invalidas"),
    ).select("dia", "respuestas", "invalidas", ratio_pct("invalidas", "respuestas", 1).alias("tasa_invalidas_pct"))


def reply_latency_daily(valid: DataFrame, replies: DataFrame) -> DataFrame:
    """Daily count, median and p95 of the wait from message to first reply (ms)."""
    first = replies.groupBy("message_id").agg(F.min("ts").alias("_r"))
    waits = valid.join(first, "message_id").select(
        F.to_date("ts").alias("dia"),
        F.expr("(unix_micros(_r) - unix_micros(ts)) div 1000").alias("espera_ms"),
    )
    agg = waits.groupBy("dia").agg(
        F.count(F.lit(1)).alias("n"), F.expr("percentile(espera_ms, array(0.5, 0.95))").alias("_p")
    )
    return agg.select(
        "dia", "n",
        F.bround(F.round(F.col("_p")[0], 6)).cast("long").alias("p50_ms"),
        F.bround(F.round(F.col("_p")[1], 6)).cast("long").alias("p95_ms"),
    )


def chat_rate_limit(valid: DataFrame, n_max: int = RATE_LIMIT) -> DataFrame:
    """Messages in the chat's trailing hour (ts - 1 h, ts], and whether above ``n_max``.

    Each message is also copied into the next hour bucket as a counter, so a
    window partitioned by (chat, hour) sees everything within an hour back;
    the busiest chat is spread over its hours.
    """
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).cast("long")
    base = valid.select("message_id", "chat_id", "ts", F.unix_micros("ts").alias("_t"), hour.alias("_h"))
    counters = base.select("chat_id", "_t", F.explode(F.array(F.col("_h"), F.col("_h") + 1)).alias("_h"),
                           F.lit(1).alias("_c"), F.lit(None).cast("long").alias("message_id"),
                           F.lit(None).cast("timestamp").alias("ts"))
    queries = base.select("chat_id", "_t", "_h", F.lit(0).alias("_c"), "message_id", "ts")
    w = Window.partitionBy("chat_id", "_h").orderBy("_t").rangeBetween(-3_600_000_000 + 1, 0)
    counted = counters.unionByName(queries).withColumn("_n", F.sum("_c").over(w))
    return counted.filter(F.col("_c") == 0).select(
        "message_id", "chat_id", "ts", F.col("_n").cast("long").alias("n_ultima_hora"),
        (F.col("_n") > n_max).alias("limitado"),
    )


def weekly_recommendations(log: DataFrame, eventos: DataFrame, now: dt.datetime, per_chat: int = 5) -> DataFrame:
    """Each chat's favourite category and that category's earliest events of the coming week."""
    from cartelera.operators.kpis import non_commands

    asked = non_commands(log).filter(F.col("intent_categoria").isNotNull()) \
        .groupBy("chat_id", "intent_categoria").agg(F.count(F.lit(1)).alias("_n"))
    fav = asked.groupBy("chat_id").agg(
        F.min(F.struct((-F.col("_n")).alias("_k"), F.col("intent_categoria").alias("c"))).alias("_f")
    ).select("chat_id", F.col("_f.c").alias("categoria"))
    week = eventos.filter((F.col("fecha_iso") >= F.lit(now)) & (F.col("fecha_iso") < F.lit(now + dt.timedelta(days=7))))
    rn = F.row_number().over(Window.partitionBy("categoria").orderBy("fecha_iso", "link"))
    top = week.select("categoria", "fecha_iso", "link").withColumn("_r", rn).filter(F.col("_r") <= per_chat) \
        .groupBy("categoria").agg(F.sort_array(F.collect_list(F.struct("fecha_iso", "link"))).alias("_l"))
    return fav.join(top, "categoria", "left").select(
        "chat_id", "categoria",
        F.coalesce(F.transform("_l", lambda x: x["link"]), F.array().cast("array<string>")).alias("links"),
    )


# Reference SQL (DuckDB) for the chat queries that plain SQL can state.

_WS_SQL = (r"\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}")

VALID_MESSAGES_SQL = rf"""
SELECT DISTINCT message_id, chat_id, ts, text FROM chat_messages
WHERE chat_id IS NOT NULL AND regexp_matches(chat_id, '[^{_WS_SQL}]')
  AND text IS NOT NULL AND regexp_matches(text, '[^{_WS_SQL}]')
"""

DEBOUNCE_MESSAGES_SQL = rf"""
WITH v AS ({VALID_MESSAGES_SQL}),
o AS (SELECT *, lag(ts) OVER (PARTITION BY chat_id ORDER BY ts, message_id) AS prev FROM v),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 5000000 THEN 1 ELSE 0 END)
          OVER (PARTITION BY chat_id ORDER BY ts, message_id ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT list(message_id ORDER BY ts, message_id)[-1] AS message_id, chat_id, max(ts) AS ts, min(ts) AS primer_ts,
       string_agg(text, ' ' ORDER BY ts, message_id) AS texto, CAST(count(*) AS INTEGER) AS n_mensajes,
       starts_with(regexp_replace(list(text ORDER BY ts, message_id)[1], '^[{_WS_SQL}]+', ''), '/') AS es_comando
FROM s GROUP BY chat_id, sid
"""

CHAT_RATE_LIMIT_SQL = rf"""
WITH v AS ({VALID_MESSAGES_SQL}),
c AS (SELECT message_id, chat_id, ts, count(*) OVER (PARTITION BY chat_id ORDER BY epoch_us(ts)
        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS n_ultima_hora FROM v)
SELECT message_id, chat_id, ts, n_ultima_hora, n_ultima_hora > 20 AS limitado FROM c
"""

REPLY_LATENCY_DAILY_SQL = rf"""
WITH v AS ({VALID_MESSAGES_SQL}),
r AS (SELECT message_id, min(ts) AS r FROM model_replies GROUP BY 1),
w AS (SELECT CAST(timezone('UTC', v.ts) AS DATE) AS dia,
             CAST(trunc((epoch_us(r.r) - epoch_us(v.ts)) / 1000) AS BIGINT) AS ms
      FROM v JOIN r USING (message_id))
SELECT dia, count(*) AS n,
       CAST(round_even(round(quantile_cont(ms, 0.5), 6), 0) AS BIGINT) AS p50_ms,
       CAST(round_even(round(quantile_cont(ms, 0.95), 6), 0) AS BIGINT) AS p95_ms
FROM w GROUP BY 1
"""

VALIDATE_LLM_OUTPUT_SQL = """
SELECT message_id, chat_id, ts, coalesce(output IS NOT NULL AND length(output) > 20, false) AS valido,
       CASE WHEN output IS NOT NULL AND length(output) > 20 THEN output
            ELSE 'Tuve un problema procesando tu pedido, probá de nuevo en un rato' END AS respuesta
FROM model_replies
"""

LLM_FAILURE_RATE_DAILY_SQL = """
WITH c AS (SELECT ts, coalesce(output IS NOT NULL AND length(output) > 20, false) AS valido FROM model_replies)
SELECT CAST(timezone('UTC', ts) AS DATE) AS dia, count(*) AS respuestas,
       count(*) FILTER (WHERE NOT valido) AS invalidas,
       CAST((2000 * count(*) FILTER (WHERE NOT valido) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0
         AS tasa_invalidas_pct
FROM c GROUP BY 1
"""

WEEKLY_RECOMMENDATIONS_SQL = """
WITH a AS (
  SELECT chat_id, intent_categoria AS c, count(*) AS n FROM queries_log
  WHERE es_comando = false AND intent_categoria IS NOT NULL GROUP BY 1, 2
), f AS (SELECT chat_id, first(c ORDER BY n DESC, c) AS categoria FROM a GROUP BY 1),
w AS (
  SELECT categoria, list(link ORDER BY fecha_iso, link)[1:5] AS links FROM eventos
  WHERE fecha_iso >= TIMESTAMPTZ '2024-03-30 12:00:00+00' AND fecha_iso < TIMESTAMPTZ '2024-04-06 12:00:00+00'
  GROUP BY 1
)
SELECT f.chat_id, f.categoria, coalesce(w.links, []) AS links FROM f LEFT JOIN w USING (categoria)
"""

def _sql_text(text: str) -> str:
    return text.replace("'", "''")


ROUTE_COMMANDS_SQL = rf"""
WITH d AS ({DEBOUNCE_MESSAGES_SQL}),
t AS (SELECT message_id, chat_id, ts,
             regexp_replace(lower(regexp_extract(texto, '^[{_WS_SQL}]*([^{_WS_SQL}]+)', 1)), '@.*$', '') AS comando
      FROM d)
SELECT message_id, chat_id, ts, comando,
       CASE comando
         WHEN '/start' THEN '{_sql_text(COMMAND_REPLIES["/start"])}'
         WHEN '/help' THEN '{_sql_text(COMMAND_REPLIES["/help"])}'
         WHEN '/metrics' THEN '{_sql_text(COMMAND_REPLIES["/metrics"])}'
       END AS respuesta
FROM t WHERE comando IN ('/start', '/help', '/metrics')
"""
