"""Built-in license templates: one-line notices and the distinctive paragraphs of common licenses."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# License names commonly used in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": [
        "CC0 1.0",
        "the Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ],
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_NOTICES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "This software is released under {}",
)

# The standard GNU license header, and the name and version to substitute for each license.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Excerpts from the published license texts.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_CONDITIONS_AND_DISCLAIMER = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    'the Software. The Software is provided "as is", without warranty of any kind, express or implied, including but '
    "not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no "
    "event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an "
    "action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or "
    "other dealings in the Software."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular "
    "purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, "
    "indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of "
    "substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any "
    "theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising "
    "in any way out of the use of this software, even if advised of the possibility of such damage."
)
_LICENSE_TEXTS = [
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_CONDITIONS_AND_DISCLAIMER}"),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_NO_ENDORSEMENT),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("All-Rights-Reserved", "All rights reserved."),
]


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as ``(license_id, text)`` pairs."""
    names = dict(_LICENSE_NAMES)
    for variant in _CREATIVE_COMMONS:
        full_name = "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in variant.split("-")
        )
        names[f"CC-{variant}-4.0"] = [
            f"CC {variant} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        ]
    notices = [
        (key, notice.format(name))
        for key in names
        for name in names[key]
        for notice in _NOTICES
    ]
    return [
        *notices,
        *((key, _GNU_HEADER.format(*args)) for key, args in _GNU_LICENSES.items()),
        *_LICENSE_TEXTS,
    ]


def build_template_table(
    spark: SparkSession, templates: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Build a DataFrame of ``license`` and ``text`` inside the JVM. Defaults to :func:`standard_templates`."""
    rows = [
        {"license": key, "text": text}
        for key, text in (standard_templates() if templates is None else templates)
    ]
    return spark.range(1, numPartitions=1).select(
        inline(
            from_json(
                lit(json.dumps(rows)), "array<struct<license: string, text: string>>"
            )
        )
    )
