"""Wording of common licences and licence notices as templates.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose words that may be left out, and
``<<var;max=N>>`` stands for up to N words of any kind. Everything else is mandatory.
Case and punctuation do not count.
"""

#: Phrases that name a licence family.
PHRASES = {
    "mit": "MIT License",
    "apache": "Apache License",
    "gpl": "General Public License",
}

NOTICES = {
    "mit-notice": """
        <<beginOptional>>This <<var;max=3>> is<<endOptional>> <<beginOptional>>released<<endOptional>>
        <<beginOptional>>licensed<<endOptional>> under the <<beginOptional>>terms of the<<endOptional>> MIT License""",
    "apache-2.0-notice": """
        Licensed under the Apache License, Version 2.0
        <<beginOptional>>(the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0<<endOptional>>""",
    "gpl-2.0-notice": """
        <<beginOptional>>This <<var;max=4>> is<<endOptional>>
        <<beginOptional>>free software; you can redistribute it and/or modify it<<endOptional>>
        <<beginOptional>>licensed<<endOptional>> under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License
        <<beginOptional>>as published by the Free Software Foundation; either<<endOptional>> version 2""",
    "gpl-3.0-notice": """
        <<beginOptional>>This <<var;max=4>> is<<endOptional>>
        <<beginOptional>>free software: you can redistribute it and/or modify it<<endOptional>>
        <<beginOptional>>licensed<<endOptional>> under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License
        <<beginOptional>>as published by the Free Software Foundation, either<<endOptional>> version 3""",
    "lgpl-2.1-notice": """
        <<beginOptional>>This <<var;max=4>> is<<endOptional>>
        <<beginOptional>>free software; you can redistribute it and/or modify it<<endOptional>>
        <<beginOptional>>licensed<<endOptional>> under <<beginOptional>>the terms of<<endOptional>> the GNU Lesser General Public
        License <<beginOptional>>as published by the Free Software Foundation; either<<endOptional>> version 2.1""",
    "lgpl-3.0-notice": """
        <<beginOptional>>This <<var;max=4>> is<<endOptional>>
        <<beginOptional>>free software: you can redistribute it and/or modify it<<endOptional>>
        <<beginOptional>>licensed<<endOptional>> under <<beginOptional>>the terms of<<endOptional>> the GNU Lesser General Public
        License <<beginOptional>>as published by the Free Software Foundation, either<<endOptional>> version 3""",
    "mpl-2.0-notice": """
        <<beginOptional>>This Source Code Form is<<endOptional>> subject to the terms of the Mozilla Public License,
        <<beginOptional>>version<<endOptional>> <<beginOptional>>v.<<endOptional>> 2.0""",
    "cc-by-nc-4.0-notice": """
        Licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0 <<beginOptional>>license<<endOptional>>""",
    "cc-by-4.0-notice": """
        Licensed under <<beginOptional>>a<<endOptional>> CC BY 4.0 <<beginOptional>>license<<endOptional>>""",
}

_VERBATIM = """
    Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not
    allowed."""

_BSD_START = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:
    <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
    <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_END = """
    THIS SOFTWARE IS PROVIDED BY <<var;max=20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
    LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

#: Whole licence texts. Those of many pages are known by their title and opening terms.
TEXTS = {
    "mit-text": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
        portions of the Software.
        <<beginOptional>>THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED<<endOptional>>""",
    "isc-text": """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "apache-2.0-text": """
        Apache License Version 2.0, January 2004 <<beginOptional>>http://www.apache.org/licenses/<<endOptional>>
        TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION <<beginOptional>>1.<<endOptional>> Definitions.
        "License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1
        through 9 of this document.""",
    "gpl-2.0-text": """
        GNU General Public License Version 2, June 1991
        <<beginOptional>>Copyright (C) 1989, 1991 Free Software Foundation, Inc.<<var;max=20>><<endOptional>>"""
    + _VERBATIM,
    "gpl-3.0-text": """
        GNU General Public License Version 3, 29 June 2007
        <<beginOptional>>Copyright (C) 2007 Free Software Foundation, Inc.<<var;max=20>><<endOptional>>"""
    + _VERBATIM,
    "lgpl-2.1-text": """
        GNU Lesser General Public License Version 2.1, February 1999
        <<beginOptional>>Copyright (C) 1991, 1999 Free Software Foundation, Inc.<<var;max=20>><<endOptional>>"""
    + _VERBATIM,
    "lgpl-3.0-text": """
        GNU Lesser General Public License Version 3, 29 June 2007
        <<beginOptional>>Copyright (C) 2007 Free Software Foundation, Inc.<<var;max=20>><<endOptional>>"""
    + _VERBATIM,
    "mpl-2.0-text": """
        Mozilla Public License Version 2.0 <<beginOptional>>1.<<endOptional>> Definitions
        <<beginOptional>>1.1.<<endOptional>> "Contributor" means each individual or legal entity that creates,
        contributes to the creation of, or owns Covered Software.""",
    "cc0-1.0-text": """
        CC0 1.0 Universal
        <<beginOptional>>CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM <<var;max=80>><<endOptional>>
        Statement of Purpose The laws of most jurisdictions throughout the world automatically confer exclusive
        Copyright and Related Rights (defined below) upon the creator""",
    "unlicense-text": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    "zlib-text": """
        This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
        software for any purpose, including commercial applications, and to alter it and redistribute it freely,
        subject to the following restrictions:""",
    "bsd-2-clause-text": _BSD_START + _BSD_END,
    "bsd-3-clause-text": _BSD_START
    + """
        <<beginOptional>>3.<<endOptional>> Neither the name of <<var;max=20>> nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission."""
    + _BSD_END,
}
