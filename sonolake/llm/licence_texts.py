"""Reference texts for licence classifier training and template matching."""

# Names that notices use to refer to each licence family.
NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ],
    "bsd": ["BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": [
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0",
    ],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 3.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "cc-by-sa": [
        "CC BY-SA",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "gpl": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ],
    "mit": ["MIT License", "MIT Licence", "Expat License"],
    "mpl": ["Mozilla Public License", "MPL-1.1", "MPL-2.0"],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Unlicense"],
}

# Standard clauses from each family's licence text or file header.
CLAUSES = {
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ],
    "apache": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
    ],
    "mpl": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at"
    ],
    "proprietary": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "released into the public domain",
    ],
}

# Format strings that turn a licence name or a clause into a training sentence.
NOTICE_FRAMES = [
    "{}",
    "Licensed under the {}",
    "This project is released under the terms of the {}, version 2 or later",
    "Distributed under {}. See the LICENSE file for details",
    "The content of this work is available under a {}, version 3",
    "SPDX-License-Identifier: {}",
    "Copyright (c) the authors. All rights reserved. Use of this source code is governed by the {}",
]
CLAUSE_FRAMES = [
    "{}",
    "Copyright (c) the authors. {}",
    "{}. See the file for details",
    "This work: {}",
]

# Synthetic hard negatives: sentences that use licence vocabulary or cite another licence but match no family.
OTHER_SENTENCES = [
    "All seats are reserved for members, and the rights of all passengers are protected",
    "Copyright (c) the authors",
    "Copyright law gives authors rights over their work",
    "Distributed under the Boost Software License, Version 1.0",
    "Er kommt mit dem Zug",
    "Licensed under the Eclipse Public License, Version 2.0",
    "Permission to use the hall is granted free of charge",
    "Please cc the team by Monday",
    "Released under the Artistic License",
    "She studied software at MIT",
    "The Apache people live in the southwest",
    "The Apache web server was updated to version 2",
    "The commons are a creative place",
    "The film was released under a different title",
    "The gnu is an antelope",
    "The library is open to the general public",
    "The pilot's license was renewed under the terms of the law",
    "The premises are licensed to sell wine",
    "The public bought a domain name",
    "This work is licensed under the Open Government Licence, version 3",
    "You can obtain a copy of the file at the office",
]
