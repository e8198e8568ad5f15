"""Standard notice templates for common licenses, keyed by SPDX identifier."""

from collections.abc import Mapping, Sequence

# Every template below contains one of these keywords. Only text near a keyword is scanned.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]e|copyright|rights\W+reserved|public\W+domain|permission|redistribut"
    r"|creative\W+commons|\bcc\W?(?:by|0)"
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free
Software Foundation, either version {} of the License, or (at your option) any later version."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GRANTS = {
    "MIT": [_MIT, "under the MIT License", "under the terms of the MIT License"],
    "ISC": [_ISC, "under the ISC License"],
    "Apache-2.0": [_APACHE, "under the Apache License, Version 2.0"],
    "BSD-2-Clause": [_BSD.format(""), "under the BSD 2-Clause License"],
    "BSD-3-Clause": [_BSD.format(_BSD_ENDORSEMENT), "under the BSD 3-Clause License"],
    "MPL-2.0": [_MPL, "under the Mozilla Public License, Version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": [
        "under CC0 1.0 Universal",
        "CC0 1.0 Universal Public Domain Dedication",
    ],
    **{
        spdx: [_GNU.format(name, version), f"under the {name}, version {version}"]
        for spdx, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{abbreviation}-4.0": [
            f"Licensed under CC {abbreviation} 4.0",
            f"under a Creative Commons {name} 4.0 International License",
        ]
        for abbreviation, name in _CREATIVE_COMMONS.items()
    },
}

TEMPLATES: Mapping[str, Sequence[str]] = {
    **{
        spdx: [*texts, f"SPDX-License-Identifier: {spdx}"]
        for spdx, texts in _GRANTS.items()
    },
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}
