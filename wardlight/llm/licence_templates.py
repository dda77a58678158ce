"""Default text templates for licence scanning, labelled by SPDX identifier."""

# Identifier for texts that reserve all rights and grant no licence.
PROPRIETARY = "LicenseRef-Proprietary"

# Names used for each licence in short notices.
LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ],
}
NOTICE_TEMPLATES = [
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
]

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
    other materials provided with the distribution. {}
    This software is provided by the copyright holders and contributors "as is" and any express or implied
    warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any
    direct, indirect, incidental, special, exemplary, or consequential damages.
"""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission.
"""
_GNU_GRANT = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at your option)
    any later version.
"""

# The grant clause from each licence's standard header, and the title or opening of its full text.
LICENCE_TEXTS = {
    "MIT": [
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. The Software is provided "as is", without warranty of any
        kind, express or implied.
        """
    ],
    "ISC": [
        """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        """
    ],
    "BSD-2-Clause": [_BSD_TERMS.format("")],
    "BSD-3-Clause": [_BSD_TERMS.format(_BSD_THIRD_CLAUSE)],
    "Apache-2.0": [
        """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        """,
        "Apache License Version 2.0, January 2004",
    ],
    "MPL-2.0": [
        """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at
        """,
        "Mozilla Public License Version 2.0",
    ],
    "GPL-2.0": [
        _GNU_GRANT.format("General", 2),
        "GNU General Public License Version 2, June 1991",
    ],
    "GPL-3.0": [
        _GNU_GRANT.format("General", 3),
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "LGPL-3.0": [
        _GNU_GRANT.format("Lesser General", 3),
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "AGPL-3.0": [
        _GNU_GRANT.format("Affero General", 3),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    PROPRIETARY: [
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
        "Proprietary and confidential.",
    ],
}

TEMPLATES = [
    *((licence, text) for licence, texts in LICENCE_TEXTS.items() for text in texts),
    *(
        (licence, notice.format(name))
        for licence, names in LICENCE_NAMES.items()
        for name in names
        for notice in NOTICE_TEMPLATES
    ),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in LICENCE_NAMES),
]
