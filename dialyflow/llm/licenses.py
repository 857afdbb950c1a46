"""License statements found by ordered signature rules."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyflow.llm import tables

#: Everything in ASCII that is no digit or letter; other characters belong to words.
NOT_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

#: Phrases that always count, wherever their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, a word or phrase that every match holds, and the license's names as patterns over words.
FAMILIES = [
    ("agpl", "affero", ["gnu affero general public license", "affero general public license"]),
    ("lgpl", "lesser general public", ["gnu lesser general public license", "lesser general public license"]),
    ("gpl", "general public license", ["gnu general public license", "general public license"]),
    ("gpl", "gnu gpl", ["gnu gpl(?: v?[123])?"]),
    ("fdl", "free documentation", ["gnu free documentation license", "free documentation license"]),
    ("apache", "apache", ["apache license", "apache software license", "apache 2 0"]),
    ("mit", "mit license", ["mit license"]),
    ("bsd", "bsd", ["bsd license", "bsd [234] clause(?: license)?", "(?:new|simplified|revised|modified) bsd license"]),
    ("mpl", "mozilla public", ["mozilla public license"]),
    ("epl", "eclipse public", ["eclipse public license"]),
    ("cddl", "common development and distribution", ["common development and distribution license"]),
    ("eupl", "european union public", ["european union public licen[cs]e"]),
    ("isc", "isc license", ["isc license"]),
    ("zlib", "zlib", ["zlib(?: libpng)? license"]),
    ("boost", "boost software", ["boost software license"]),
    ("artistic", "artistic license", ["artistic license"]),
    ("unlicense", "unlicense", ["unlicense"]),
    ("ofl", "open font", ["sil open font license", "open font license"]),
    ("odbl", "open database", ["open database license"]),
    ("cc0", "cc0", ["cc0(?: 1 0)?"]),
    ("cc-by-nc-nd", "cc by nc nd", ["cc by nc nd(?: [1234] [05])?"]),
    ("cc-by-nc-sa", "cc by nc sa", ["cc by nc sa(?: [1234] [05])?"]),
    ("cc-by-nc", "cc by nc", ["cc by nc(?: [1234] [05])?"]),
    ("cc-by-nd", "cc by nd", ["cc by nd(?: [1234] [05])?"]),
    ("cc-by-sa", "cc by sa", ["cc by sa(?: [1234] [05])?"]),
    ("cc-by", "cc by", ["cc by(?: [1234] [05])?"]),
    ("cc-by-nc", "attribution noncommercial", ["creative commons attribution noncommercial"]),
    ("cc-by-sa", "attribution sharealike", ["creative commons attribution sharealike"]),
    ("cc-by", "commons attribution", ["creative commons attribution"]),
    ("public-domain", "public domain", ["(?:in|into|to) the public domain", "public domain dedication"]),
    ("proprietary", "all rights reserved", ["all rights reserved"]),
    ("gpl", "gpl", ["gpl(?:v?[123])?"]),
    ("lgpl", "lgpl", ["lgpl(?:v?[23])?"]),
    ("agpl", "agpl", ["agpl(?:v?[13])?"]),
    ("fdl", "gfdl", ["gfdl"]),
    ("mpl", "mpl", ["mpl(?:v?2)? [12] [01]", "mplv?2"]),
    ("epl", "epl", ["epl [12] 0", "eplv?[12]"]),
    ("cddl", "cddl", ["cddl"]),
    ("eupl", "eupl", ["eupl"]),
    ("bsd", "0bsd", ["0bsd"]),
    ("boost", "bsl 1 0", ["bsl 1 0"]),
    ("artistic", "artistic", ["artistic [12] 0"]),
    ("ofl", "ofl 1", ["ofl 1 [01]"]),
    ("odbl", "odbl", ["odbl"]),
    ("wtfpl", "wtfpl", ["wtfpl"]),
]

#: Label, keyword and sentences of the licenses' own texts and file headers.
TEXTS = [
    ("mit", "permission", [
        "permission is hereby granted free of charge(?! to any person or organization)(?! to any person obtaining a copy of the font)",
        "(?:the )?above copyright notice and this permission notice shall be included in all copies"]),
    ("boost", "permission", ["permission is hereby granted free of charge to any person or organization"]),
    ("ofl", "permission", ["permission is hereby granted free of charge to any person obtaining a copy of the font software"]),
    ("isc", "permission", [
        "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"]),
    ("postgresql", "permission", [
        "permission to use copy modify and distribute this software and its documentation for any purpose without fee "
        "and without a written agreement is hereby granted"]),
    ("fdl", "permission", [
        "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"]),
    ("bsd", "redistribution", [
        "redistribution and use in source and binary forms",
        "redistributions of source code must retain the above copyright notice",
        "redistributions in binary form must reproduce the above copyright notice"]),
    ("bsd", "neither the name", ["neither the name (?:[^ ]+ ){1,20}?may be used to endorse or promote products"]),
    ("gpl", "redistribute", ["redistribute it and or modify it under the terms of (?:version [23] of )?the gnu general public license"]),
    ("lgpl", "redistribute", ["redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"]),
    ("agpl", "redistribute", ["redistribute it and or modify it under the terms of the gnu affero general public license"]),
    ("apache", "compliance with the license", ["you may not use this (?:file|software|work) except in compliance with the license"]),
    ("apache", "contributor hereby grants", [
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"]),
    ("mpl", "source code form", ["this source code form is subject to the terms of the mozilla public license"]),
    ("epl", "accompanying", [
        "accompanying materials are made available under the terms of the eclipse public license",
        "accompanying program is provided under the terms of this eclipse public license"]),
    ("zlib", "misrepresented", ["misrepresented you must not claim that you wrote the original software"]),
    ("zlib", "altered source versions", ["altered source versions must be plainly marked as such"]),
    ("unlicense", "unencumbered", ["unencumbered software released into the public domain"]),
    ("cc0", "neighboring rights", ["neighboring rights to this work", "neighboring rights to the work"]),
    ("artistic", "conditions under which a package", ["conditions under which a package may be copied"]),
    ("psf", "psf hereby grants", ["psf hereby grants licensee a nonexclusive royalty free"]),
    ("proprietary", "unauthorized copying", ["unauthorized copying of this file via any medium is strictly prohibited"]),
    *((label, "spdx license identifier", [f"spdx license identifier {name}"]) for label, name in [
        ("mit", "(?:mit|x11)(?: 0)?"), ("isc", "isc"), ("zlib", "zlib"), ("unlicense", "unlicense"),
        ("postgresql", "postgresql"), ("psf", "(?:psf|python) 2 0"), ("ncsa", "ncsa")]),
]

#: A grant takes in a notice of reserved rights shortly before it, which then says nothing of its own.
RESERVED = "(?:all rights reserved (?:[^ ]+ ){0,12}?)?"

#: Ways to state a license by name, by priority: a grant, a name with its version, the bare name.
STATEMENTS = [
    (1, "(?:is |are )?licensed under (?:the )?(?:terms of the )?{}"),
    (1, "(?:is |are )?released under (?:the )?(?:terms of the )?{}"),
    (1, "distributed under (?:the )?(?:terms of the )?{}"),
    (1, "available under (?:the )?(?:terms of the )?{}"),
    (1, "published under (?:the )?(?:terms of the )?{}"),
    (1, "subject to the (?:terms of the )?{}"),
    (2, "{}(?: version| v)? [0-9]+(?: [0-9]+)?(?: or (?:any )?later(?: version)?)?"),
    (3, "(?:the )?{}"),
]
CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.7}


class Rule(NamedTuple):
    label: str
    priority: int
    pattern: str
    phrase: bool


def rules() -> dict[str, list[Rule]]:
    """All rules by the keyword that gates them."""
    gated: dict[str, list[Rule]] = {}
    for label, keyword, names in FAMILIES:
        own = gated.setdefault(keyword, [])
        own += [Rule(label, priority, (RESERVED if priority == 1 and label != "proprietary" else "") + form.format(name), False)
                for name in names for priority, form in STATEMENTS]
    for label, keyword, sentences in TEXTS:
        gated.setdefault(keyword, []).extend(
            Rule(label, 1, (RESERVED if label != "proprietary" else "") + sentence, False) for sentence in sentences)
    for phrase, label in PHRASES.items():
        gated.setdefault(phrase, []).append(Rule(label, 3, phrase, True))
    return gated


def _rule_table() -> Column:
    return F.array(*(
        F.struct(F.lit(f" {keyword}").alias("keyword"),
                 F.array(*(F.struct(F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"),
                                    F.lit(r.phrase).alias("phrase"), F.lit(f" {r.pattern}(?= )").alias("pattern"))
                           for r in own)).alias("rules"))
        for keyword, own in rules().items()))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """label, priority, phrase, start, stop of a rule's matches, counted in words.

    Cutting the text before every match leaves pieces that begin with one.
    """
    pieces = F.split(words, F.concat(F.lit("(?="), rule["pattern"], F.lit(")")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        match = F.regexp_substr(piece, F.concat(F.lit("^"), rule["pattern"]))
        length = _spaces(F.coalesce(match, piece))
        place = F.struct(state["at"].alias("start"), (state["at"] + length).alias("stop"))
        return F.struct((state["at"] + _spaces(piece)).alias("at"), F.concat(state["found"], F.array(place)).alias("found"))

    found = F.aggregate(pieces, nothing, step)["found"]
    return F.transform(F.slice(found, F.lit(2), F.size(found)), lambda place: F.struct(
        place["start"].alias("start"), (-place["stop"]).alias("minus_stop"), rule["priority"].alias("priority"),
        rule["label"].alias("label"), rule["phrase"].alias("phrase")))


def _outermost(found: Column) -> Column:
    """Detections that don't lie within another of the same or a better priority.

    In order of their starts, longer ones first, a detection lies within an earlier
    one if that one's end isn't before its own.
    """
    reach = F.array(*(F.lit(-1) for _ in CONFIDENCE))
    kept = F.array().cast("array<struct<start:int,stop:int,priority:int,label:string>>")

    def step(state: Column, item: Column) -> Column:
        stop = -item["minus_stop"]
        inside = F.element_at(state["reach"], item["priority"]) >= stop
        own = F.struct(item["start"].alias("start"), stop.alias("stop"), item["priority"].alias("priority"),
                       item["label"].alias("label"))
        further = F.transform(state["reach"], lambda r, i: F.when(i + 1 >= item["priority"], F.greatest(r, stop)).otherwise(r))
        return F.struct(further.alias("reach"),
                        F.when(inside, state["kept"]).otherwise(F.concat(state["kept"], F.array(own))).alias("kept"))

    return F.aggregate(F.array_sort(found), F.struct(reach.alias("reach"), kept.alias("kept")), step)["kept"]


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, phrases, detections.

    ``phrases`` holds start and label of every place where a phrase of ``PHRASES``
    stands. ``detections`` holds start, stop, priority and label of what the rules
    found, words counted from 0. Rules are tried only where their keyword occurs.
    Where detections overlap, one that lies within another gives way, unless its own
    priority is better.

    NULL and empty texts have no words and no detections. Repeated rows are scanned
    each; columns other than doc_id and text are ignored.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.coalesce("text", F.lit(""))
    telling = sorted({max(keyword.split(), key=len) for keyword in rules()})
    likely = F.lit(False)
    for word in telling:
        likely |= F.contains(F.col("lowered"), F.lit(word))
    words = F.trim(F.regexp_replace(F.translate("text", upper, lower), f"[{NOT_WORD}]+", " "))
    # The mark in front keeps a match at the first word from standing at position 0.
    rows = (docs.select("doc_id", text.alias("text"), F.lower(text).alias("lowered"))
            .select("doc_id", F.regexp_count("text", F.lit(f"[^{NOT_WORD}]+")).cast("long").alias("n_words"),
                    F.when(likely, F.concat(F.lit(". "), words, F.lit(" "))).alias("words")))
    able = F.filter(_rule_table(), lambda group: F.contains(F.col("words"), group["keyword"]))
    tried = F.flatten(F.transform(able, lambda group: group["rules"]))
    found = F.flatten(F.transform(tried, lambda rule: _places(F.col("words"), rule)))
    nothing = F.array().cast("array<struct<start:int,minus_stop:int,priority:int,label:string,phrase:boolean>>")
    located = rows.select("doc_id", "n_words", F.when(F.col("words").isNotNull(), found).otherwise(nothing).alias("found"))
    phrases = F.transform(F.filter("found", lambda f: f["phrase"]), lambda f: F.struct(f["start"], f["label"]))
    return located.select("doc_id", "n_words", phrases.alias("phrases"), _outermost(F.col("found")).alias("detections"))


def scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how often and where the phrases stand, and the labels of all rules.

    ``score`` is the confidence of the best detection: 1 for a grant, less for a
    name alone, 0 for none.
    """
    starts, names = F.col("phrases.start"), F.col("phrases.label")
    best = F.array_min(F.col("detections.priority"))
    confidence = F.lit(0.0)
    for priority, value in CONFIDENCE.items():
        confidence = F.when(best == priority, value).otherwise(confidence)
    return (scan(tables.read(spark, root, "documents"))
            .select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                    F.array_min(starts).cast("long").alias("first_word"),
                    F.array_max(starts).cast("long").alias("last_word"), _joined(names).alias("base_labels"),
                    _joined(F.concat(names, F.col("detections.label"))).alias("labels"), confidence.alias("score")))
