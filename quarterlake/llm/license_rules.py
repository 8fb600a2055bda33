"""Licences named or reproduced in texts, recognised sentence by sentence.

Sentences are brought to one form and mapped to identifiers of known licence sentences.
The sequence of identifiers is then matched against ordered rules: a rule that comes first
takes its sentences away from later ones, so a full licence text is not also reported as
the fragments it is made of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Sentences of public licences in normalised form, as regular expressions: (identifier, pattern).
SENTENCES = [
    ("SPDX", r"spdx-license-identifier"),
    ("MITPermission", r"^permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MITNotice", r"^the above copyright notice and this permission notice shall be included in all copies"),
    ("ISCPermission", r"^permission to use, copy, modify, and( or)? distribute this software for any purpose with or without fee"),
    ("BSDPermission", r"^redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSDSource", r"redistributions? of source code must retain the above copyright notice"),
    ("BSDBinary", r"redistributions? in binary form must reproduce the above copyright notice"),
    ("BSDEndorse", r"neither the names? of .* nor the names of .* contributors may be used to endorse"),
    ("AsIs", r"^(the|this) software is provided .{0,60}as is"),
    ("Liability", r"^in no event shall .* be liable"),
    ("AGPLVersion3", r"gnu affero general public license.*(version|v) ?3"),
    ("LGPLVersion3", r"gnu (lesser|library) general public license.*(version|v) ?3"),
    ("LGPLVersion2", r"gnu (lesser|library) general public license.*(version|v) ?2"),
    ("GPLVersion3Later", r"gnu general public license.*(version|v) ?3.*or .*later"),
    ("GPLVersion3", r"gnu general public license.*(version|v) ?3"),
    ("GPLVersion2Later", r"gnu general public license.*(version|v) ?2.*or .*later"),
    ("GPLVersion2", r"gnu general public license.*(version|v) ?2"),
    ("ApacheBasis", r"distributed under the license is distributed on an as is basis"),
    ("ApacheVersion2", r"apache license,? (version|v) ?2"),
    ("MPLVersion2", r"mozilla public license,? (version|v\.?) ?2"),
    ("MITName", r"(licensed|released|available|distributed) under (the )?(terms of the )?(mit|expat) license"),
    ("BSDName", r"(licensed|released|available|distributed) under (the|a) .{0,20}bsd.{0,10} license"),
    ("CC0", r"creative commons (zero|cc0)|\bcc0\b"),
    ("CCBYNCSA", r"\bcc[ -]by-nc-sa\b|attribution-noncommercial-sharealike"),
    ("CCBYNCND", r"\bcc[ -]by-nc-nd\b|attribution-noncommercial-noderivs"),
    ("CCBYNC", r"\bcc[ -]by-nc\b|attribution-noncommercial"),
    ("CCBYSA", r"\bcc[ -]by-sa\b|attribution-sharealike"),
    ("CCBYND", r"\bcc[ -]by-nd\b|attribution-noderivs"),
    ("CCBY", r"\bcc[ -]by\b|creative commons attribution"),
    ("PublicDomain", r"(released|placed|dedicated) (in)?to the public domain"),
    ("Reserved", r"all rights reserved"),
    ("OtherLicense", r"\b(licensed|released|distributed) under\b"),
]

#: Ordered rules: (licence, identifiers in sequence as a regular expression; ``~`` is up to two other sentences).
RULES = [
    ("MIT", r"<MITPermission>~<MITNotice>(~<AsIs>)?(~<Liability>)?"),
    ("ISC", r"<ISCPermission>(~<AsIs>)?(~<Liability>)?"),
    ("BSD-3-Clause", r"<BSDPermission>~<BSDSource>~<BSDBinary>~<BSDEndorse>(~<AsIs>)?(~<Liability>)?"),
    ("BSD-2-Clause", r"<BSDPermission>~<BSDSource>~<BSDBinary>(~<AsIs>)?(~<Liability>)?"),
    ("AGPL-3.0", "<AGPLVersion3>"), ("LGPL-3.0", "<LGPLVersion3>"), ("LGPL-2.x", "<LGPLVersion2>"),
    ("GPL-3.0-or-later", "<GPLVersion3Later>"), ("GPL-3.0", "<GPLVersion3>"),
    ("GPL-2.0-or-later", "<GPLVersion2Later>"), ("GPL-2.0", "<GPLVersion2>"),
    ("Apache-2.0", "<ApacheVersion2>(~(<AsIs>|<ApacheBasis>))?"), ("MPL-2.0", "<MPLVersion2>"),
    ("MIT", "<MITName>|<MITPermission>"), ("BSD", "<BSDName>|<BSDPermission>"), ("CC0-1.0", "<CC0>"),
    ("CC-BY-NC-SA", "<CCBYNCSA>"), ("CC-BY-NC-ND", "<CCBYNCND>"), ("CC-BY-NC", "<CCBYNC>"),
    ("CC-BY-SA", "<CCBYSA>"), ("CC-BY-ND", "<CCBYND>"), ("CC-BY", "<CCBY>"),
    ("public-domain", "<PublicDomain>"), ("all-rights-reserved", "<Reserved>"),
    ("declared", r"<SPDX>"), ("unrecognised", "<OtherLicense>"),
]
_HINT = r"licen[sc]e|permission|redistribut|copyright|as is|liable|\bcc0?\b|creative commons|public domain|rights reserved|\breleased\b"

#: Comment marks around the text of a line, so that a line of marks only is an empty one.
_COMMENT = r"(?m)^[\x20\t]*+(?:<!--|-->|/\*+|\*+/?|//+|#+|--+|;+|%+)|(?<![\x20\t])[\x20\t]*+\*++/?[\x20\t\r]*+$"
#: An SPDX tag with its expression: identifiers joined by operators.
_SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
_SPDX = rf"((?i:spdx-license-identifier):[\x20\t]*{_SPDX_ID}(?:[\x20\t]+(?:OR|AND|WITH)[\x20\t]+{_SPDX_ID})*)"
#: A sentence ends at a full stop before white space (not that of "v. 2"), at an empty line, and
#: where a known licence sentence begins after a copyright line or a list mark.
_END = (r"(?i)(?<=[.!?])(?<!\bv\.)\s+|\n\s*\n|\s(?=permission\s+(?:is\s+hereby|to\s+use,)|redistributions?\s+(?:and\s+use|of\s+source|in\s+binary)"
        r"|the\s+above\s+copyright\s+notice\s+and\s+this)")


def _spdx_names(text: Column) -> Column:
    """Licences in the text's SPDX tags, as written there; exceptions after WITH are none."""
    tags = F.transform(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)), lambda x: F.regexp_replace(
        F.regexp_replace(x, r"^[^:]*:\s*", ""), r"\s+WITH\s+\S+", ""))
    names = F.flatten(F.transform(tags, lambda x: F.split(x, r"\s+(?:OR|AND)\s+")))
    return F.transform(names, lambda x: F.rtrim(F.btrim(x, F.lit("()")), F.lit(".:-")))


def _normalised(sentence: Column) -> Column:
    """Lower case, without comment marks and quotes, white space as single spaces."""
    return F.btrim(F.regexp_replace(F.regexp_replace(F.lower(sentence), "[\"'`*#/“”]+", " "), r"\s+", " "))


def _identifier(sentence: Column) -> Column:
    return F.coalesce(*[F.when(F.rlike(sentence, F.lit(p)), F.lit(f"<{name}>")) for name, p in SENTENCES], F.lit("<_>"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licenses``, ``sentence_ids`` and ``sentences`` of every document.

    ``licenses`` are distinct names in order of the rules, then those in SPDX tags, ``sentence_ids`` the known
    sentences in text order, ``sentences`` their normalised texts. A text without any, also
    a null or empty one, has empty arrays. Only sentences with a word typical of licences
    are looked up; repeated rows are read each.
    """
    # Line breaks inside a sentence are white space; an SPDX tag stands alone.
    text = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), _COMMENT, ""), _SPDX, "\n\n$1\n\n")
    sentences = F.split(text, _END)
    hinted = F.rlike(F.lower(F.coalesce("text", F.lit(""))), F.lit(_HINT))
    none = F.array().cast("array<struct<id:string,text:string>>")
    found = F.transform(F.transform(F.filter(sentences, lambda s: s != ""), _normalised), lambda s: F.struct(
        F.when(F.rlike(s, F.lit(_HINT)), _identifier(s)).otherwise("<_>").alias("id"), s.alias("text")))
    tagged = F.when(F.rlike("text", F.lit("(?i)spdx-license-identifier")), _spdx_names(F.col("text")))
    known = docs.select("doc_id", F.when(hinted, found).otherwise(none).alias("_found"),
                        F.coalesce(tagged, F.array().cast("array<string>")).alias("_tagged"))
    state = F.struct(F.array_join("_found.id", "").alias("left"), F.array().cast("array<string>").alias("names"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p.replace("~", "(<_>){0,2}")).alias("pattern")) for name, p in RULES])
    matched = F.aggregate(rules, state, lambda acc, rule: F.struct(
        F.regexp_replace(acc["left"], rule["pattern"], F.lit("<_>")).alias("left"),
        F.when(F.rlike(acc["left"], rule["pattern"]), F.array_append(acc["names"], rule["name"]))
        .otherwise(acc["names"]).alias("names")), lambda acc: F.array_distinct(acc["names"]))
    hits = F.filter("_found", lambda x: x["id"] != "<_>")
    some = F.size(hits) > 0
    named = F.when(F.size("_tagged") > 0, F.array_distinct(F.concat(F.array_remove(matched, "declared"), "_tagged"))).otherwise(matched)
    return known.select("doc_id", F.when(some, named).otherwise(F.array().cast("array<string>")).alias("licenses"),
                        F.transform(hits, lambda x: F.btrim(x["id"], F.lit("<>"))).alias("sentence_ids"),
                        F.transform(hits, lambda x: x["text"]).alias("sentences"))
