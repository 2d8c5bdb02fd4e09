"""Word lists for training the name detector, and syllables for generating fake names."""

# Common given names, grouped by script.
FEMALE_NAMES = (
    """Abigail Adriana Agnes Aisha Alice Amanda Amelia Amy Angela Anna Barbara Beatriz Birgit Brenda Camille Carmen
    Carol Catherine Charlotte Chiara Christine Claire Cynthia Deborah Diana Donna Dorothy Elena Elizabeth Emily Emma
    Fatima Francesca Gabriela Greta Hannah Heather Helen Ingrid Isabel Jane Janet Jennifer Jessica Judith Julia
    Karen Kathleen Kimberly Laura Lauren Linda Lisa Lucia Margaret Maria Marie Mary Megan Melissa Michelle Monique
    Nancy Natalie Nicole Olivia Patricia Priya Rachel Rebecca Ruth Sabine Sandra Sarah Sofia Stephanie Susan Teresa
    Ursula Yuko""",
    """Анастасия Анна Виктория Дарья Екатерина Елена Ирина Людмила Мария Надежда Наталья Ольга Светлана Татьяна
    Юлия""",
    """Αναστασία Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Σοφία Χριστίνα""",
)
MALE_NAMES = (
    """Adam Ahmed Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Dennis Diego
    Donald Edward Eric Fernando Francisco Gary George Giovanni Gregory Hans Henry Hiroshi Jacob Jacques James Jason
    Javier Jeffrey John Jonathan Jose Joseph Joshua Juan Justin Kenneth Kevin Klaus Luis Lukas Marco Matthew Michael
    Miguel Mohammed Nicholas Oliver Omar Pablo Patrick Paul Peter Philippe Pierre Rajesh Richard Robert Ronald Ryan
    Samuel Scott Stefan Stephen Steven Thomas Timothy Walter William Wolfgang""",
    """Александр Алексей Андрей Борис Виктор Владимир Дмитрий Евгений Иван Игорь Максим Михаил Николай Олег Павел
    Сергей Юрий""",
    """Αλέξανδρος Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος""",
)
GIVEN_NAMES = (*FEMALE_NAMES, *MALE_NAMES, "Alex Casey Dominique Jamie Robin Sam")
# Common surnames across many languages.
SURNAMES = """
    Adams Allen Anderson Andersson Bailey Baker Becker Bennett Bernard Bianchi Brooks Brown Campbell Carter Castillo
    Chen Clark Cohen Collins Cooper Costa Davis Dubois Edwards Esposito Evans Fernandez Ferrari Fischer Fitzgerald
    Flores Foster Garcia Goldberg Gomez Gonzalez Gupta Hamilton Hansen Harris Hassan Hernandez Hoffmann Horvath Hughes
    Ivanov Jackson Jansen Jenkins Johnson Jones Kelly Khan Kim Kowalski Kumar Larsen Lee Lefebvre Lewis Lindqvist
    Lopez Martin Martinez McDonald Mensah Meyer Miller Mitchell Moore Morales Moreau Morgan Morris Murphy Müller
    Nakamura Nelson Nguyen Novak Okonkwo Oliveira Parker Patel Pereira Perez Peterson Petrovic Phillips Popescu Powell
    Ramirez Reynolds Richardson Rivera Roberts Robinson Rodriguez Rogers Romano Rossi Russell Sanchez Santos Schmidt
    Schneider Sharma Silva Singh Smith Stewart Sullivan Suzuki Tanaka Taylor Thompson Torres Turner Wagner Walker Wang
    Watson Weber Williams Wilson Wright Yamamoto Yilmaz Zhang Zimmermann Αλεξίου Αντωνίου Βλάχος Γεωργίου Δημόπουλος
    Καραγιάννης Κωνσταντινίδης Μακρής Μανωλάκη Νικολαΐδης Οικονόμου Παπαδάκης Παπαδοπούλου Παπαδόπουλος Σταυρίδου
    Абрамович Алексеев Белоусов Бондаренко Васильев Вишневский Волкова Егорова Зайцева Иванов Ильин Ковальчук Козлов
    Кузнецов Лебедева Макаров Михайлова Морозов Никитин Новиков Орлова Покровская Попова Семёнов Смирнова Соколов
    Сорокина Степанова Фёдорова Шевченко
""".split()

# Stop words that often start a sentence and are never part of a name, regardless of context.
FUNCTION_WORDS = """
    a about after all als also an and any are as at au auf aus be because before but by can ce con dans das de dear
    dem den der des did die do does du each ein eine el elle en er es et every for from had has have he hello her here
    hi his how however i if il im in is ist it its la las later le les los many meanwhile mit more most my no not now
    of on once one only or other our para please por pour que she sie since so some such sur than thanks that the
    their then there these they this those to today un und under une von was we were what when where which while who
    why with y yes yesterday you your zu για η και με ο οι στο το в вчера и к когда мы на но он она они по с это
""".split()
# Words that are often capitalised in dates and in the names of places, organisations and works.
COMMON_WORDS = """
    abteilung academy act africa agency airlines airport america american android angeles apache apple april area army
    asia assemblée association atlantic august australia avenue award bank bay beach berlin best big board book bridge
    britain british building bundesrepublik business california canada capital castle center central centre chapter
    chief china chinese christmas church city ciudad civil club code college commission committee commons company
    computer conference congress control corporation council county court creative cup daily data day december
    democratic department design deutsche deutschland development digital director district earth east eastern
    economic edition education empire energy engine england english estados europe european faculty february federal
    festival figure financial first force foundation france free french friday game games general german germany
    gesellschaft global gobierno golden google government grand great group guide health high history holy home
    hospital hotel house human inc india indian information institute international internet introduction island italy
    january japan journal july june kingdom lake language latin law league learning library licence license life
    limited linux london machine magazine main management manager march market media medical men microsoft middle
    minister ministry monday motors mountain museum music nacional national nationale nations network neue new news
    north northern nouvelle november nueva ocean october office old olympic open orleans pacific page paris park party
    police policy post president press prime privacy prize project public red regierung report republic research
    review rights river road royal russia république saint san saturday school science second secretary section
    security senator september series server service services social society société software source south southern
    space spain square stadt standard star state states station straße street studio sunday supreme system systems
    table team technology terms theatre thursday time times tower trade tuesday unidos union united universidad
    university universität université valley verlag version visual wall war web wednesday west western windows women
    world year york ένωση αθήνα βουλή δημοκρατία εθνική ελλάδα ελληνική ευρωπαϊκή μεγάλη νέα πανεπιστήμιο πλατεία
    τράπεζα υπουργείο академия банк большой великая восток государственная дума европа западная красная министерство
    москва московский нижний новая область площадь правительство президент республика российская россия санкт северная
    совет союз театр улица университет федерация центральный южный
""".split()

# Honorifics. A capitalised word that follows one is treated as a name.
FEMALE_TITLES = "Mrs Ms Miss Frau Mme Mlle Madame Sra Señora Госпожа".split()
MALE_TITLES = "Mr Herr Monsieur Sr Señor Господин".split()
TITLES = [*FEMALE_TITLES, *MALE_TITLES, "Mx", "Dr", "Prof"]
# Uncased scripts: common Chinese surnames, titles that follow a Chinese name, and titles that precede an Arabic name.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗郑梁谢宋唐许韩邓冯曹"
HAN_TITLES = "先生 女士 小姐 教授 博士 老师 医生".split()
ARABIC_TITLES = "السيد السيدة الدكتور الدكتورة الأستاذ الأستاذة".split()

# Fake name components per script: prefixes, middle syllables, and suffixes for female, male and family names.
NAME_PARTS = {
    "Latin": {
        "opening": "al ar bel bern cal car cor dal dar el fer gal hal jan kel lor mal mar mel nor ros sel tal val",
        "middle": "ad al am an end er est et ic id il in iv ol om or",
        "female": "a ia ina ella ette issa ena ora",
        "male": "o io us ert on an ard ias",
        "family": "son ley ton man ford er berg ez ini wood",
    },
    "Cyrillic": {
        "opening": "бел бор вас вел гал дар зар кал лад люб мал мир рад сав тих яр",
        "middle": "ан ар ен ер ил им ол ом ос ут",
        "female": "а ия ена ита",
        "male": "ий ан ир ей",
        "family": "ов ев енко ук",
    },
    "Greek": {
        "opening": "αλ ανδρ βασ γαλ δαμ θαλ καλ λαμπρ μαρ νικ παν σταμ",
        "middle": "αν αρ ατ ελ ερ ιλ ομ ον",
        "female": "ία ίνα ένη ούλα",
        "male": "ίος έας ίνος άρης",
        "family": "άκης ίδης άτος όπουλος",
    },
}
