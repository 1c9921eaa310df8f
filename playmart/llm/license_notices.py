"""Licence names and notice phrases, in their standard public wording."""

# Aliases for each licence family, used after a prefix from LEAD_INS.
NAMES = {
    "agpl": ["GNU Affero General Public License", "AGPL-3.0", "GNU AGPL", "AGPLv3"],
    "apache": ["Apache License, Version 2.0", "Apache-2.0", "Apache Software License"],
    "bsd": ["BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ],
    "cc-by-nd": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 License",
    ],
    "cc-by-sa": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike License",
    ],
    "gpl": [
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GPL-3.0",
        "GPL-2.0",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
    ],
    "isc": ["ISC License"],
    "lgpl": ["GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0", "GNU LGPL"],
    "mit": ["MIT License", "MIT Licence", "Expat License"],
    "mpl": ["Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0 Universal", "CC0-1.0", "Unlicense"],
}

LEAD_INS = [
    "",
    "License:",
    "SPDX-License-Identifier:",
    "Licensed under",
    "Licensed under the",
    "Released under the",
    "This work is licensed under the",
    "This project is distributed under the terms of the",
    "Text is available under a",
]

# Standalone excerpts from licence texts and headers, used without a prefix.
GRANTS = {
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License."
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation"
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation"
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation"
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ],
    "mit": [
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
}

# Licence names outside the known families. "____" is a placeholder for any unseen name.
OTHER_NAMES = [
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Eclipse Public License",
    "GNU Free Documentation License",
    "Open Government Licence",
    "End User License Agreement",
    "____ License",
    "____ Public License, version 3",
]

# Negative examples: ordinary sentences that share vocabulary with licence notices.
PROSE = [
    "She studied at MIT and works for the Mozilla Foundation.",
    "The Apache web server runs on this project.",
    "Version 2.0 of the software was released under a new name.",
    "The general public is free to use the library.",
    "All seats are reserved, and human rights are the theme of this work.",
    "He lost his driving license.",
    "It was sent by mail with a cc to 4 people.",
    "Er kam mit dem Zug, und alle Rechte Dritter blieben unberührt.",
]
