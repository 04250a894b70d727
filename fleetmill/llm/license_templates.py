"""Reference templates that files are matched against to detect their licence."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, regexp_replace, struct

from fleetmill.sources.filesystem import as_pattern

PROPRIETARY = "LicenseRef-Proprietary"

# Names of common licences as they appear in one-line notices, keyed by SPDX identifier.
NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "the Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "the Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "the Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} "
    "for more details."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. {third_clause}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
    'CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)

# Standard file headers for the long licences, and the licence terms for the short ones.
STANDARD_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format(name="Affero General Public License", version="3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions "
        "and limitations under the License."
    ),
    "BSD-2-Clause": _BSD_TERMS.format(third_clause=""),
    "BSD-3-Clause": _BSD_TERMS.format(
        third_clause="Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission. "
    ),
    "GPL-2.0": _GNU_HEADER.format(name="General Public License", version="2"),
    "GPL-3.0": _GNU_HEADER.format(name="General Public License", version="3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."
    ),
    "LGPL-2.1": _GNU_HEADER.format(name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(name="Lesser General Public License", version="3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        'copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY '
        "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
        "PARTICULAR PURPOSE AND NONINFRINGEMENT."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    PROPRIETARY: "All rights reserved.",
}

# AGPL replacements for GPL passages, keyed by (start marker, end marker). The end marker is not replaced.
_AGPL_REPLACEMENTS = {
    (
        "GNU GENERAL PUBLIC LICENSE",
        "Copyright (C)",
    ): "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ("The GNU General Public License is a free", "The licenses for most"): (
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software."
    ),
    ("To protect your rights", "The precise terms"): (
        "Developers that use our General Public Licenses protect your rights with two steps: (1) assert copyright on "
        "the software, and (2) offer you this License which gives you legal permission to copy, distribute and/or "
        "modify the software. The GNU Affero General Public License is designed specifically to ensure that, in such "
        "cases, the modified source code becomes available to the community. It requires the operator of a network "
        "server to provide the source code of the modified version running there to the users of that server."
    ),
    ("13. Use with the GNU Affero", "Notwithstanding any other"): (
        "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other "
        "provision of this License, if you modify the Program, your modified version must prominently offer all "
        "users interacting with it remotely through a computer network (if your version supports such interaction) "
        "an opportunity to receive the Corresponding Source of your version by providing access to the "
        "Corresponding Source from a network server at no charge, through some standard or customary means of "
        "facilitating copying of software."
    ),
}


def load_full_texts() -> dict[str, str]:
    """Load the full licence texts from ``license_texts``, keyed by SPDX identifier."""
    files = (
        file
        for file in (resources.files(__package__) / "license_texts").iterdir()
        if file.name.endswith(".txt")
    )
    return dict(
        sorted(
            (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
            for file in files
        )
    )


def _derive_agpl_template(gpl_text: str) -> str:
    """Derive an approximate full-text AGPL template from the GPL, so the AGPL is not misclassified as the GPL."""
    for (start_marker, end_marker), replacement in _AGPL_REPLACEMENTS.items():
        start = gpl_text.index(start_marker)
        gpl_text = f"{gpl_text[:start]}{replacement}\n\n{gpl_text[gpl_text.index(end_marker, start) :]}"
    return gpl_text


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` rows for common licences: SPDX tags, one-line notices, headers and full texts."""
    full_texts = load_full_texts()
    templates = [
        *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in NAMES),
        *(
            (spdx_id, f"Licensed under {name}.")
            for spdx_id, names in NAMES.items()
            for name in names
        ),
        *STANDARD_TEXTS.items(),
        *full_texts.items(),
        ("AGPL-3.0", _derive_agpl_template(full_texts["GPL-3.0"])),
    ]
    rows = (
        struct(lit(spdx_id).alias("license"), lit(text).alias("text"))
        for spdx_id, text in templates
    )
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def read_templates(spark: SparkSession, directory: str) -> DataFrame:
    """Read templates from files named ``<licence>.txt``, such as the full texts of the SPDX licence list."""
    files = spark.read.text(
        as_pattern(directory), wholetext=True, pathGlobFilter="*.txt"
    )
    license_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_name.alias("license"), col("value").alias("text"))
