"""The names and standard notices of common public licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text to search for. A match needs an alignment score of at least ``min_score``."""

    name: str
    label: str
    text: str
    min_score: float = 0.8


def _make_name_template(text: str, label: str) -> LicenseTemplate:
    return LicenseTemplate(text, label, text, min_score=1.0)


# The three most common software licenses, matched by the phrase that every mention contains.
COMMON_NAMES = (
    _make_name_template("mit license", "mit"),
    _make_name_template("apache license", "apache"),
    _make_name_template("general public license", "gpl"),
)

OTHER_NAMES = (
    _make_name_template("lesser general public license", "lgpl"),
    _make_name_template("affero general public license", "agpl"),
    _make_name_template("mozilla public license", "mpl"),
    _make_name_template("eclipse public license", "epl"),
    _make_name_template("bsd license", "bsd"),
    _make_name_template("cc0 1.0", "cc0"),
    _make_name_template("cc by 4.0", "cc-by"),
    _make_name_template("cc by-sa", "cc-by-sa"),
    _make_name_template("cc by-nc", "cc-by-nc"),
    _make_name_template("cc by-nd", "cc-by-nd"),
    _make_name_template("all rights reserved", "reserved"),
)

# Verbatim grants and notices that each license asks authors to include in their work.
NOTICES = (
    LicenseTemplate(
        "mit grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    LicenseTemplate(
        "apache notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense dedication",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
