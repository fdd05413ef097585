"""Schema definitions for the source tables."""

from __future__ import annotations

from rateflow.functions.change import RATE_TYPE

# Currencies, metals and units with a USD rate declared in the staging model, in alphabetical order.
DECLARED_CURRENCIES = """
    AED AFN ALL AMD ANG AOA ARS AUD AWG AZN BAM BBD BDT BGN BHD BIF BMD BND BOB BRL BSD BTC BTN BWP BYN
    BYR BZD CAD CDF CHF CLF CLP CNH CNY COP CRC CUC CUP CVE CZK DJF DKK DOP DZD EGP ERN ETB EUR FJD FKP
    GBP GEL GGP GHS GIP GMD GNF GTQ GYD HKD HNL HRK HTG HUF IDR ILS IMP INR IQD IRR ISK JEP JMD JOD JPY
    KES KGS KHR KMF KPW KRW KWD KYD KZT LAK LBP LKR LRD LSL LTL LVL LYD MAD MDL MGA MKD MMK MNT MOP MRU
    MUR MVR MWK MXN MYR MZN NAD NGN NIO NOK NPR NZD OMR PAB PEN PGK PHP PKR PLN PYG QAR RON RSD RUB RWF
    SAR SBD SCR SDG SEK SGD SHP SLE SLL SOS SRD STD SVC SYP SZL THB TJS TMT TND TOP TRY TTD TWD TZS UAH
    UGX UYU UZS VES VND VUV WST XAF XAG XAU XCD XDR XOF XPF YER ZAR ZMK ZMW ZWL
""".split()

DECLARED_PAIRS = tuple(f"USD{currency}" for currency in DECLARED_CURRENCIES)
# The wide table has one extra rate column that the staging model does not declare.
WIDE_PAIRS = (*DECLARED_PAIRS, "USDXCG")

CURRENCY_PAIRS = "pair string, quote_currency string, kind string"

FEEDS = """
    feed_id bigint, process_name string, provider string, pairs array<string>,
    warn_after_days int, error_after_days int
"""

REQUESTS = """
    id bigint, process_name string, status string, additional_info string,
    ts_requested timestamp_ntz, ts_completed timestamp_ntz
"""

LEDGER = """
    request_id bigint, process_name string, extract_date date, status string, record_count bigint,
    ts_requested timestamp_ntz, ts_completed timestamp_ntz
"""

RESPONSES = """
    response_id bigint, process_name string, rate_date date, fetched_at timestamp_ntz,
    http_status int, body string
"""

FILE_LISTING = "feed_id bigint, path string, last_modified timestamp_ntz"

FILES = f"{FILE_LISTING}, content string"

RAW = "feed_id bigint, filename string, last_modified timestamp_ntz, data string"

WIDE = f"""
    id bigint, feed_id bigint, date_val date,
    {", ".join(f"{pair.lower()} {RATE_TYPE}" for pair in WIDE_PAIRS)},
    updated_at timestamp_ntz
"""

HISTORY = f"quote_id bigint, feed_id bigint, pair string, date_val date, rate {RATE_TYPE}, updated_at timestamp_ntz"

EVENTS = "event_id bigint, ts timestamp_ntz, value double"

SCHEMAS_BY_TABLE = {
    "api_responses": RESPONSES,
    "ct_extracted_dates": LEDGER,
    "ct_request_info": REQUESTS,
    "currency_pairs": CURRENCY_PAIRS,
    "cv_exchange_rates": WIDE,
    "events": EVENTS,
    "fx_raw": RAW,
    "landing_files": FILES,
    "rate_feeds": FEEDS,
    "rate_history": HISTORY,
}
