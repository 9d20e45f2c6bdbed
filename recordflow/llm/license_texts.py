"""Phrase and standard notice templates for detecting well-known public licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies the license ``label``.

    A match may have at most ``1 - min_similarity`` word edits per word of the template.
    """

    name: str
    label: str
    text: str
    min_similarity: float = 0.8


def make_phrase_template(text: str, label: str) -> LicenseTemplate:
    """Create a template that requires a word-for-word match and uses its text as its name."""
    return LicenseTemplate(text, label, text, 1.0)


BASE_PHRASES = (
    make_phrase_template("under the mit license", "mit"),
    make_phrase_template("apache license version 2", "apache-2"),
    make_phrase_template("cc by nc", "cc-by-nc"),
)

EXTENDED_PHRASES = (
    make_phrase_template("all rights reserved", "all-rights-reserved"),
    make_phrase_template("cc by 4 0", "cc-by"),
    make_phrase_template("cc by nd", "cc-by-nd"),
    make_phrase_template("cc by sa", "cc-by-sa"),
    make_phrase_template("cc0 1 0", "cc0"),
    make_phrase_template("gnu general public license version 2", "gpl-2"),
    make_phrase_template("gnu general public license version 3", "gpl-3"),
    make_phrase_template("spdx license identifier apache 2", "apache-2"),
    make_phrase_template("spdx license identifier gpl 2", "gpl-2"),
    make_phrase_template("spdx license identifier gpl 3", "gpl-3"),
    make_phrase_template("spdx license identifier mit", "mit"),
)

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
    file except in compliance with the License. You may obtain a copy of the License at"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met"""

_CREATIVE_COMMONS = (
    "This work is licensed under a Creative Commons {} 4.0 International License."
)

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
    free to copy, modify, publish, use, compile, sell, or distribute this software"""

NOTICES = tuple(
    LicenseTemplate(f"{label} notice", label, text)
    for label, text in {
        "agpl-3": _GNU.format("Affero General", "3"),
        "apache-2": _APACHE,
        "bsd": _BSD,
        "cc-by": _CREATIVE_COMMONS.format("Attribution"),
        "cc-by-nc": _CREATIVE_COMMONS.format("Attribution-NonCommercial"),
        "cc-by-nc-nd": _CREATIVE_COMMONS.format(
            "Attribution-NonCommercial-NoDerivatives"
        ),
        "cc-by-nc-sa": _CREATIVE_COMMONS.format("Attribution-NonCommercial-ShareAlike"),
        "cc-by-nd": _CREATIVE_COMMONS.format("Attribution-NoDerivatives"),
        "cc-by-sa": _CREATIVE_COMMONS.format("Attribution-ShareAlike"),
        "gpl-2": _GNU.format("General", "2"),
        "gpl-3": _GNU.format("General", "3"),
        "isc": _ISC,
        "lgpl-2.1": _GNU.format("Lesser General", "2.1"),
        "lgpl-3": _GNU.format("Lesser General", "3"),
        "mit": _MIT,
        "mpl-2": _MOZILLA,
        "unlicense": _UNLICENSE,
    }.items()
)

TEMPLATES = (*BASE_PHRASES, *EXTENDED_PHRASES, *NOTICES)
